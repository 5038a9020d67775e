"""Fuzzy deduplication of documents and lines."""
