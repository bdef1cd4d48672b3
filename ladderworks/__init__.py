"""Player statistics on Spark: builds player records, dashboards and models from CSV drops and message topics."""

__version__ = "0.1.0"
