"""Operators that prepare text corpora: search, deduplication, filtering, extraction and mixing."""
