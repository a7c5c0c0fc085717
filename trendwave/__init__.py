"""trendwave: trend analytics over RSVP activity, built on Spark DataFrames.

The library turns raw RSVP feeds into typed nested rows, moves them through an
Avro-encoded message log, keeps an exponentially decaying score per key (as a
Structured Streaming state or as a batch backfill over stored tables) and ranks
the events and topics that are trending.

Modules
-------
schema      the RSVP record, message-log, scoring-input and score-state types
functions   column expressions: decay arithmetic, topic names, Avro and JSON codecs
sources     readers and writers for feeds, message logs and score sinks
operators   DataFrame -> DataFrame transformations (scoring, ranking, reports)
streaming   stateful Structured Streaming jobs built on the same operators
plans       whole jobs over stored tables, each a function of (spark, table_dir)
"""

from trendwave.defaults import ALPHA, PERIOD_MS, TOPIC

__all__ = ["ALPHA", "PERIOD_MS", "TOPIC"]
