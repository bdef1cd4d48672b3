"""Domain-independent distributed operators that handle key skew."""
