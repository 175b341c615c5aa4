"""Readers and writers for CSV files, JSON records, Parquet tables and the shared work directory."""
