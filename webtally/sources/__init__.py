"""Data sources: Parquet tables, log files, appended blocks and key ranges."""
