"""Validation and monitoring reports over RSVP tables and message logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwave.defaults import PERIOD_MS, YES
from trendwave.functions.scalars import epoch_ms


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def row_fingerprint(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row, 128 bits together.

    The row is first written as JSON, which names every non-null field, so
    a null can never shift to another field unnoticed (hashing the columns
    directly skips nulls).  Rows that are exact copies share both hashes; a
    false match needs a 128-bit collision.
    """
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return F.xxhash64(text), F.xxhash64(F.lit("row"), text)


def rsvp_null_report(rsvps: DataFrame) -> DataFrame:
    """Row counts, exact copies and missing scoring fields, as one row.

    Three aggregation levels and no join: rows are grouped by their 128-bit
    fingerprint (exact copies), then by ``rsvp_id`` (versions of an RSVP),
    then once more over everything.  Only the fingerprint and a few flags
    are shuffled, never whole rows, and every level aggregates map-side.
    """
    h1, h2 = row_fingerprint(rsvps)
    flags = {
        "null_mtime": F.col("mtime").isNull(),
        "null_response": F.col("response").isNull(),
        "null_event_id": F.col("event.event_id").isNull(),
        "null_group": F.col("group").isNull(),
        "null_topics": F.col("group.group_topics").isNull(),
        "not_yes_no": F.col("response").isNotNull() & ~F.col("response").isin(YES, "no"),
    }
    rows = rsvps.select(h1.alias("_h1"), h2.alias("_h2"), "rsvp_id",
                        *[_flag(c).alias(n) for n, c in flags.items()])
    copies = rows.groupBy("_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("rsvp_id").alias("rsvp_id"),
        *[F.max(n).alias(n) for n in flags])
    cnt = F.col("_copies")
    per_row = copies.select("rsvp_id", cnt, *[(cnt * F.col(n)).alias(n) for n in flags])
    sums = list(flags)
    per_id = per_row.groupBy("rsvp_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(c).alias(c) for c in sums])
    return per_id.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        *[F.sum(c).cast("long").alias(c) for c in sums],
        F.count(F.when(F.col("rsvp_id").isNotNull() & (F.col("distinct_rows") >= 2), 1))
        .cast("long").alias("repeated_rsvp_ids"),
    ).fillna(0)


def topic_name_variants(rsvps: DataFrame) -> DataFrame:
    """Every (urlkey, topic_name) spelling with the number of entries carrying it."""
    entries = rsvps.select(F.explode(F.col("group.group_topics")).alias("t")).where(F.col("t").isNotNull())
    return (entries.groupBy(F.col("t.urlkey").alias("urlkey"), F.col("t.topic_name").alias("topic_name"))
                   .agg(F.count(F.lit(1)).alias("rows")))


def yes_by_country(rsvps: DataFrame, value: str = YES) -> DataFrame:
    """Yes answers, distinct events and distinct members per group country."""
    yes = rsvps.where(F.col("response") == F.lit(value))
    return yes.groupBy(F.col("group.group_country").alias("group_country")).agg(
        F.count(F.lit(1)).alias("yes_rsvps"),
        F.countDistinct(F.col("event.event_id")).alias("events"),
        F.countDistinct(F.col("member.member_id")).alias("members"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once (equal key and value bytes), with copy counts."""
    groups = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return groups.where(F.col("copies") > 1).select(
        F.col("key").cast("string").alias("key"), "value", "copies", "first_timestamp", "last_timestamp")


def late_arrivals(decoded: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Messages that reached the log at least one period after their mtime.

    ``decoded`` is a decoded message log: log columns plus the record fields.
    """
    lateness = epoch_ms("timestamp") - F.col("mtime")
    return (decoded.where(F.col("mtime").isNotNull())
                   .select("partition", "offset", F.col("event.event_id").alias("event_id"),
                           "response", "mtime", lateness.alias("lateness_ms"))
                   .where(F.col("lateness_ms") >= period_ms))
