"""Readers and writers for text files, JSON records, Parquet tables and stored indexes."""
