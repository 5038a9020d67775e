"""Readers and writers for tables, dumps, CSV files and date-partitioned directories."""
