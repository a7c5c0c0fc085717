"""Readers and writers: stored tables, feed files, message logs and score sinks."""

from trendwave.sources.tables import read_table

__all__ = ["read_table"]
