"""Ingest raw log files into the keyed log table."""
