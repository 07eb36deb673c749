"""Readers and writers: the given tables, CSV export lines, CSV export files, generated data."""
