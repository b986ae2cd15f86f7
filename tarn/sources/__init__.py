"""Readers and writers: Parquet tables, raw lines, delimited text and JSON."""
