"""Declared schemas, and the readers and writers for Parquet tables and delivered CSV files."""
