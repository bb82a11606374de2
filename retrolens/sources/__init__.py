"""Readers and writers for Parquet directories, catalog schemas, relational databases and CSV files."""
