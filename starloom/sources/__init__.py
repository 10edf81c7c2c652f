"""Readers and writers for operational data and results: Parquet, JDBC and JSON files."""
