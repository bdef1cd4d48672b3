"""Column expressions for numeric cleaning, rounding, metrics, CSV and JSON handling, and UTC date arithmetic."""
