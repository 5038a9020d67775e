"""Batch jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Extra keyword `options` (input path overrides, years, sampling) are passed to `corpus.Corpus`. In every
ranking, `place` is 1-based and ties are broken in code point order.
"""
