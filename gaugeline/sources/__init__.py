"""Readers and writers: Parquet tables, the store, raw files and relational databases."""
