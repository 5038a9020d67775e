"""Scalable, skew-tolerant utilities for checkpointing, joins, lookups and ranking."""
