"""Trend detection and text analytics for threaded discussions, on Spark."""

__version__ = "0.1.0"
