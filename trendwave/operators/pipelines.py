"""The two whole programs as chains of DataFrame operators.

``ingest_pipeline`` turns landed feed chunks into log messages plus a
quarantine; ``trend_pipeline`` turns log messages into the per-key score
changelog.  Both accept static frames; ``trend_pipeline`` also accepts a
streaming frame, where the fold becomes stream state.  The runnable stream
jobs in :mod:`trendwave.streaming.jobs` attach sinks and checkpoints to
the same steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwave.defaults import ALPHA, PERIOD_MS, TOPIC
from trendwave.operators import scoring
from trendwave.operators.prepare import arrival_scoring_rows
from trendwave.schema import SCORING_FIELDS
from trendwave.sources import feed, messages as log
from trendwave.streaming.scores import decayed_scores_stream


def ingest_pipeline(chunks: DataFrame, topic: str = TOPIC) -> tuple[DataFrame, DataFrame]:
    """``(messages, quarantine)`` for feed chunks: frame, decode, validate,
    encode accepted records as Avro and key them; the rest is quarantined.

    Both outputs derive from the same parse; write them from a persisted or
    stored parse when running both, so the feed is parsed once.
    """
    parsed = chunks.transform(feed.split_json_objects).transform(feed.parse_feed_objects)
    messages = (parsed.transform(feed.drop_malformed).select("record.*")
                      .transform(log.encode_avro)
                      .transform(lambda encoded: log.to_messages(encoded, topic)))
    quarantine = feed.rejects(parsed).select(*feed.QUARANTINE_COLUMNS)
    return messages, quarantine


def trend_pipeline(messages: DataFrame, key: str = "event_id", period_ms: int = PERIOD_MS,
                   alpha: float = ALPHA, late: str = "rewind") -> DataFrame:
    """Score changelog (one row per key and batch) from log messages.

    Messages are decoded permissively (undecodable ones are left out),
    accepted answers are batched by log time, and each key's score is folded
    batch by batch: with ``applyInPandas`` over a static log, with stream
    state over a streaming one.
    """
    decoded = log.decode_messages(messages, fields=SCORING_FIELDS)
    rows = arrival_scoring_rows(decoded.where(F.col("decode_error").isNull()), "timestamp", period_ms)
    if messages.isStreaming:
        return decayed_scores_stream(rows, key=key, period_ms=period_ms, alpha=alpha, late=late)
    return scoring.score_history(scoring.batch_summary(rows, key=key), key=key,
                                 period_ms=period_ms, alpha=alpha, late=late)
