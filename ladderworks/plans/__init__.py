"""Predefined queries. Each takes a SparkSession and a directory of the standard tables and returns a DataFrame.

Each ``<name>_sql`` module holds the DuckDB reference SQL for module ``<name>``; the tests compare their results.
"""
