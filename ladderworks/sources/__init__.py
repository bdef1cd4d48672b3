"""Data sources and sinks: tables, CSV files, topics and stores."""
