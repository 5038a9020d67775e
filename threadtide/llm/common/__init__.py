"""Shared operator utilities: document keys, Arrow batching, sharded search and union-find."""
