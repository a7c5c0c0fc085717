"""Score state seeded from a stored table, then continued by a stream.

A backfill over stored RSVPs (:func:`trendwave.operators.scoring.decayed_scores`)
gives every key's final ``(topics, score, last_mtime, rsvp_count)``.  That table becomes
the initial state of :func:`trendwave.streaming.scores.decayed_scores_stream`, which
applies the stream's batches after it.  Keys first seen in the stream start from zero;
keys only in the table keep their seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwave.operators.scoring import final_states
from trendwave.streaming.scores import STATE_SCHEMA


def seeded_final_scores(seed: DataFrame, changelog: DataFrame, key: str = "event_id") -> DataFrame:
    """Every key's state after the last batch of table and stream together.

    A stream row of a key always has a larger ``rsvp_count`` than its seed, so it wins.
    """
    base = seed.select(key, F.lit(None).cast("long").alias("batch"), *STATE_SCHEMA.names)
    both = base.unionByName(changelog.select(key, "batch", *STATE_SCHEMA.names))
    return final_states(both, key).select(key, *STATE_SCHEMA.names)
