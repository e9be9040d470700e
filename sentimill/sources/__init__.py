"""Readers and writers: parquet tables, the raw CSV feed, CSV files and prediction files."""
