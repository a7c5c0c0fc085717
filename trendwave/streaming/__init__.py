"""Stateful Structured Streaming jobs built on the same operators as the tables.

scores   decayed score per key as stream state, and its changelog
seeded   the same state started from a backfill over stored tables
dedup    first delivery of each message, with expiring state
ingest   landed feed chunks to the message log and the quarantine
live     a live top-k refreshed after every micro-batch
jobs     sources, operators and sinks wired into runnable queries
"""
