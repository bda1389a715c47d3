"""Operators for preparing text corpora: deduplication, filtering, scoring, encoding and archiving."""
