"""Readers and writers: parquet tables, CSV exports, text, logs, the stored purchase table."""
