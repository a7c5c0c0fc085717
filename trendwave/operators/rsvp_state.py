"""The current answer of every RSVP, and descriptive rows built from it.

An RSVP that changes is sent again with the same ``rsvp_id``; the latest
version is the one with the greatest ``mtime`` (null lowest).  Picking it is
one aggregation whose buffer is a single row per key, so a key with many
versions never gathers them in one place; rows tied on the ordering columns
go to the least row, compared field by field with nulls first, which makes
the choice independent of input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwave.defaults import YES


def _desc_nulls_low(c: str) -> list[Column]:
    # In an ascending ``min``: non-null values first, largest first; then nulls.
    return [F.col(c).isNull(), F.bitwise_not(F.col(c))]


def latest_rows(df: DataFrame, key: Column | str, by: tuple[str, ...], name: str = "key") -> DataFrame:
    """One row per ``key``: the row with the greatest ``by`` columns (nulls
    lowest), ties to the least row.  Returns ``name`` plus the original columns
    and ``_rows``, the number of rows of the key."""
    key_col = F.col(key) if isinstance(key, str) else key
    order = [c for col in by for c in _desc_nulls_low(col)]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row.alias("_row"))
    picked = (df.groupBy(key_col.alias(name))
                .agg(F.min(ordered).alias("_best"), F.count(F.lit(1)).alias("_rows")))
    return picked.select(name, "_best._row.*", "_rows")


def upsert_rsvp_state(rsvps: DataFrame) -> DataFrame:
    """The latest version of every RSVP (one row per ``rsvp_id``, null ids as one key)."""
    return latest_rows(rsvps, "rsvp_id", ("mtime",), name="_rsvp_key").drop("_rsvp_key", "_rows")


def current_yes_counts(state: DataFrame, value: str = YES) -> DataFrame:
    """Current yes answers, their guests and total people per event.

    Events whose latest answers hold no yes appear with zeros.
    """
    yes = F.col("response") == F.lit(value)
    guests = F.coalesce(F.col("guests"), F.lit(0).cast("long"))
    out = (state.groupBy(F.col("event.event_id").alias("event_id"))
                .agg(F.count(F.when(yes, 1)).alias("yes_rsvps"),
                     F.sum(F.when(yes, guests).otherwise(0)).cast("long").alias("guests")))
    return out.withColumn("people", F.col("yes_rsvps") + F.col("guests"))


def event_profiles(rsvps: DataFrame) -> DataFrame:
    """One descriptive row per event, from its latest row by ``(mtime, rsvp_id)``."""
    rows = rsvps.where(F.col("event.event_id").isNotNull())
    latest = latest_rows(rows, F.col("event.event_id"), ("mtime", "rsvp_id"), name="event_id")
    return latest.select(
        "event_id",
        F.col("event.event_name").alias("event_name"),
        F.col("event.event_url").alias("event_url"),
        F.col("event.time").alias("event_time"),
        F.col("group.group_id").alias("group_id"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_city").alias("group_city"),
        F.col("group.group_country").alias("group_country"),
        F.col("_rows").alias("rsvp_rows"),
    )
