"""Readers and writers for Parquet and CSV tables, uploaded files and the versioned store."""
