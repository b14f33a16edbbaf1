"""Readers and writers for CSV exports, Parquet directories, catalog tables and scratch space."""
