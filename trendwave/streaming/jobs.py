"""Runnable stream jobs: a source, the operators and the sinks, wired together.

Each ``start_*`` function starts its queries and returns them; with
``trigger={"availableNow": True}`` they drain what has landed and stop, and
started again with the same ``root`` they resume from their checkpoints.
Sources are message logs or landed chunks read with
:func:`trendwave.sources.messages.read_messages` (``fmt="kafka"`` on a
cluster with a broker, or a folder of Parquet files with the same columns).
Outputs and checkpoints go under ``root``, which must be a folder every
executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendwave.defaults import ALPHA, PERIOD_MS, TOPIC
from trendwave.operators.prepare import arrival_scoring_rows
from trendwave.schema import SCORING_FIELDS
from trendwave.sources import captures
from trendwave.sources import feed as feed_src
from trendwave.sources import messages as log
from trendwave.sources import sinks
from trendwave.streaming import dedup, ingest, live, scores


def read_log(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """A message log as a stream: a folder path for file logs, or Kafka options."""
    if fmt == "kafka":
        return log.read_messages(spark, "kafka", **options)
    return log.read_messages(spark, fmt, source, **options)


def start_trend_job(spark: SparkSession, source: str, root: str, fmt: str = "parquet",
                    trigger: dict | None = None, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                    late: str = "rewind", **options) -> list[StreamingQuery]:
    """The analyzer: log -> decode -> accepted rows -> decayed score changelog.

    Writes ``<root>/changelog`` (one row per event and batch) and
    ``<root>/quarantine`` (messages that do not decode).
    """
    decoded = log.decode_messages(read_log(spark, source, fmt, **options), fields=SCORING_FIELDS)
    changelog = scores.trend_stream(decoded, period_ms, alpha, late)
    return [
        sinks.write_scores(changelog, f"{root}/checkpoints/changelog", fmt="parquet",
                           path=f"{root}/changelog", trigger=trigger),
        sinks.write_stream(scores.quarantine_stream(decoded), f"{root}/quarantine",
                           f"{root}/checkpoints/quarantine", trigger=trigger),
    ]


def start_topic_trend_job(spark: SparkSession, source: str, root: str, fmt: str = "parquet",
                          trigger: dict | None = None, period_ms: int = PERIOD_MS,
                          alpha: float = ALPHA, late: str = "rewind", **options) -> StreamingQuery:
    """Decayed score per topic as stream state: ``<root>/topic_changelog``."""
    decoded = log.decode_messages(read_log(spark, source, fmt, **options), fields=SCORING_FIELDS)
    changelog = scores.topic_trend_stream(decoded, period_ms, alpha, late)
    return sinks.write_scores(changelog, f"{root}/checkpoints/topics", fmt="parquet",
                              path=f"{root}/topic_changelog", trigger=trigger)


def start_live_ranking_job(spark: SparkSession, source: str, root: str, k: int = 10,
                           fmt: str = "parquet", trigger: dict | None = None,
                           **options) -> StreamingQuery:
    """The analyzer with a live top ``k`` of events kept in ``<root>/ranking``."""
    decoded = log.decode_messages(read_log(spark, source, fmt, **options), fields=SCORING_FIELDS)
    return live.live_top_k(scores.trend_stream(decoded), root, f"{root}/checkpoints/live", k,
                           trigger=trigger)


def start_live_topics_job(spark: SparkSession, source: str, root: str, k: int = 10,
                          fmt: str = "parquet", trigger: dict | None = None,
                          **options) -> StreamingQuery:
    """A live top ``k`` of topics kept in ``<root>/ranking``.

    Late messages count without turning a topic's clock back, and topics are
    compared at the latest time of all.
    """
    decoded = log.decode_messages(read_log(spark, source, fmt, **options), fields=SCORING_FIELDS)
    return live.live_top_k(scores.topic_trend_stream(decoded, late="clamp"), root, f"{root}/checkpoints/live", k,
                           key="topic", trigger=trigger, shared_time=True)


def start_dedup_job(spark: SparkSession, source: str, root: str, expire: str = "1 minute",
                    fmt: str = "parquet", trigger: dict | None = None, **options) -> StreamingQuery:
    """First deliveries of the log appended to ``<root>/first_deliveries``."""
    first = dedup.first_deliveries_stream(read_log(spark, source, fmt, **options), expire)
    return sinks.write_stream(first, f"{root}/first_deliveries", f"{root}/checkpoints/dedup",
                              trigger=trigger)


def start_ingest_job(spark: SparkSession, source: str, root: str, topic: str = TOPIC,
                     fmt: str = "parquet", trigger: dict | None = None, log_fmt: str = "parquet",
                     log_options: dict | None = None, **options) -> StreamingQuery:
    """Landed feed chunks -> ``<root>/messages`` and ``<root>/quarantine``.

    With ``log_fmt="kafka"`` and the broker in ``log_options``, messages are also sent there.
    """
    chunks = feed_src.read_feed(spark, source, streaming=True, fmt=fmt, **options)
    return ingest.ingest_stream(chunks, f"{root}/messages", f"{root}/quarantine",
                                f"{root}/checkpoints/ingest", topic, trigger, log_fmt, **(log_options or {}))


def start_capture_job(spark: SparkSession, source: str, root: str, topic: str = TOPIC,
                      trigger: dict | None = None, log_fmt: str = "parquet", log_options: dict | None = None,
                      piece_bytes: int = captures.PIECE_BYTES, **options) -> StreamingQuery:
    """Raw capture files of any size -> ``<root>/messages`` and ``<root>/quarantine``."""
    parts = captures.read_captures(spark, source, streaming=True, **options)
    return ingest.ingest_captures(parts, f"{root}/messages", f"{root}/quarantine", f"{root}/checkpoints/captures",
                                  topic, trigger, log_fmt, piece_bytes, **(log_options or {}))


def start_seeded_job(spark: SparkSession, seed: DataFrame, source: str, root: str,
                     fmt: str = "parquet", trigger: dict | None = None, **options) -> StreamingQuery:
    """The analyzer with state seeded from ``seed`` (final backfill scores per event)."""
    decoded = log.decode_messages(read_log(spark, source, fmt, **options), fields=SCORING_FIELDS)
    ok = decoded.where(decoded["decode_error"].isNull())
    rows = arrival_scoring_rows(ok, "timestamp")
    changelog = scores.decayed_scores_stream(rows, seed=seed)
    return sinks.write_scores(changelog, f"{root}/checkpoints/seeded", fmt="parquet",
                              path=f"{root}/changelog", trigger=trigger)
