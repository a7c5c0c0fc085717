"""Jobs over the message log ``rsvp_messages``, and publishing to a log.

Scores from the log use the log's own clock for batching: a message belongs
to batch ``floor(epoch ms of its timestamp / 10 s)``, so a batch can hold
RSVPs modified long before, and a late batch moves an event's clock back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.defaults import PERIOD_MS, TOPIC
from trendwave.operators import reports, scoring
from trendwave.operators.prepare import arrival_scoring_rows, as_timestamps, flatten_record
from trendwave.schema import SCORING_FIELDS
from trendwave.sources import messages as log
from trendwave.sources.tables import read_table
from trendwave.sources.workspace import new_folder


def _messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "rsvp_messages")


def decoded_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every message with its decoded RSVP fields; undecodable ones carry
    ``decode_error`` and null fields."""
    return log.decode_messages(_messages(spark, table_dir))


def readable_rsvps(spark: SparkSession, table_dir: str) -> DataFrame:
    """The RSVPs of the log as a flat table with real timestamps, for ad-hoc questions."""
    decoded = log.decode_avro(_messages(spark, table_dir), mode="PERMISSIVE").where("decode_error IS NULL")
    return as_timestamps(flatten_record(decoded, "record"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value): the delivery with least
    (timestamp, partition, offset).  A partial aggregation keeps one row per
    message and task before the shuffle."""
    first = F.min(F.struct("timestamp", "partition", "offset", *[
        c for c in messages.columns if c not in ("key", "value", "timestamp", "partition", "offset")]))
    return messages.groupBy("key", "value").agg(first.alias("_f")).select("key", "value", "_f.*")


def log_scoring_rows(decoded: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Accepted decoded messages as scoring rows, batched by log time."""
    return arrival_scoring_rows(decoded.where(F.col("decode_error").isNull()), "timestamp", period_ms)


def late_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages that reached the log at least one decay period after their mtime."""
    decoded = log.decode_messages(_messages(spark, table_dir), fields=("response", "mtime", "event"))
    return reports.late_arrivals(decoded)


def duplicate_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages delivered more than once, with copy counts and first/last times."""
    return reports.duplicate_messages(_messages(spark, table_dir))


def log_score_history(spark: SparkSession, table_dir: str, dedup: bool = False,
                      late: str = "rewind", with_topics: bool = True) -> DataFrame:
    """Changelog of per-event scores over the log, one row per event and batch.

    ``with_topics=False`` leaves the topic lists out (null), which lets the
    batch summary run as a hash aggregation instead of sorting every row to
    find each batch's first one.
    """
    messages = _messages(spark, table_dir)
    if dedup:
        messages = first_deliveries(messages)
    rows = log_scoring_rows(log.decode_messages(messages, fields=SCORING_FIELDS))
    summary = scoring.batch_summary(rows, topics="topic_name" if with_topics else None)
    return scoring.score_history(summary, late=late)


DUPLICATE_MESSAGES_SQL = """
SELECT decode(key) AS key, value, count(*)::BIGINT AS copies,
       timezone('UTC', min("timestamp")) AS first_timestamp,
       timezone('UTC', max("timestamp")) AS last_timestamp
FROM rsvp_messages GROUP BY key, value HAVING count(*) > 1
"""


def late_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final per-event score over the log; late batches rewind the event's clock."""
    final = scoring.final_states(log_score_history(spark, table_dir, with_topics=False))
    return final.select("event_id", "score", "last_mtime", "rsvp_count")


def late_scores_clamped(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final per-event score over the log; a late batch never moves the clock back.

    Every period count is then non-negative, so the closed form applies.
    """
    decoded = log.decode_messages(_messages(spark, table_dir), fields=SCORING_FIELDS)
    summary = scoring.batch_summary(log_scoring_rows(decoded), topics=None)
    return scoring.decayed_scores(summary, late="clamp")


def trend_scores_deduped(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final per-event score over the log after dropping producer retries."""
    final = scoring.final_states(log_score_history(spark, table_dir, dedup=True, with_topics=False))
    return final.select("event_id", "score", "last_mtime", "rsvp_count")


def latest_scores_from_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each event's latest row of the stored score changelog."""
    return scoring.final_states(log_score_history(spark, table_dir))


# ------------------------------------------------------------------ publish

def encode_rsvps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored RSVP as one bare Avro datum, with its id and mtime."""
    rsvps = read_table(spark, table_dir, "rsvps")
    return log.encode_avro(rsvps, keep=("rsvp_id", "mtime"))


def publish_rsvps(spark: SparkSession, table_dir: str, topic: str = TOPIC) -> DataFrame:
    """Publish every stored RSVP to a message log and read the log back.

    The log is a new folder under the shared checkpoint folder; reading it
    back gives stable keys (a random key is drawn once, when written).
    """
    rsvps = read_table(spark, table_dir, "rsvps")
    messages = log.to_messages(log.encode_avro(rsvps), topic)
    path = new_folder(spark, "rsvp_log")
    log.write_messages(messages, path)
    return spark.read.parquet(path)
