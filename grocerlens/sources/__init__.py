"""Readers for the store's data: Parquet tables, SQL text, till export files."""
