"""Operators for parsing, combining, deduplicating and summarising posts and threads."""
