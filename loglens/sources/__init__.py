"""Batch readers: Parquet tables, text files and JSON documents."""
