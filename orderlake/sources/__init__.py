"""Readers and writers: Parquet landing tables, CSV files and stored tables."""
