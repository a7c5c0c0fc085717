"""Shape RSVP records into the flat rows the scorer reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwave.defaults import PERIOD_MS, YES
from trendwave.functions.scalars import batch_of, epoch_ms, is_accepted, topic_names
from trendwave.schema import RSVP


def flatten_record(df: DataFrame, col: str = "value") -> DataFrame:
    """Expand a decoded record struct into top-level columns, dropping the rest."""
    return df.select(f"{col}.*")


def as_epoch_ms(df: DataFrame) -> DataFrame:
    """Bind a frame to the RSVP schema with epoch-millisecond times.

    Timestamp-typed ``mtime`` or ``event.time`` columns are turned back into
    epoch milliseconds; missing fields become nulls, extra ones are dropped.
    """
    cols = []
    for f in RSVP.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        dtype = df.schema[f.name].dataType.typeName()
        if f.name == "mtime" and dtype in ("timestamp", "timestamp_ntz"):
            c = F.unix_millis(c.cast("timestamp"))
        elif f.name == "event" and dtype == "struct":
            inner = df.schema["event"].dataType["time"].dataType.typeName() \
                if "time" in df.schema["event"].dataType.names else "long"
            if inner in ("timestamp", "timestamp_ntz"):
                c = c.withField("time", F.unix_millis(c.getField("time").cast("timestamp")))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def as_timestamps(df: DataFrame) -> DataFrame:
    """The RSVP view with timestamp-typed ``mtime`` and ``event.time``, for people and reports.

    The epoch values are milliseconds, so they go through ``timestamp_millis``; a plain
    cast would read them as seconds.  Values outside the years 1 to 9999 become null.
    """
    time = lambda c: F.when(c.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(c))
    event = F.when(F.col("event").isNotNull(), F.col("event").withField("time", time(F.col("event.time"))))
    return df.withColumns({"mtime": time(F.col("mtime")), "event": event})


def filter_response(df: DataFrame, value: str = YES) -> DataFrame:
    """Rows whose answer is exactly ``value``: case-sensitive, nulls dropped."""
    return df.where(F.col("response") == F.lit(value))


def accepted_rsvps(df: DataFrame, value: str = YES) -> DataFrame:
    """Rows that count towards a score: answer exactly ``value`` and a known mtime."""
    return df.where(is_accepted("response", "mtime", value))


def project_rsvps(df: DataFrame) -> DataFrame:
    """The flat scoring input of RSVP rows.

    A null parent struct gives null fields; ``topic_name`` keeps the order and
    the nulls of the group's topic list.  ``rsvp_id`` is kept as the
    tie-breaker that makes the "first row" of a batch well defined.
    """
    return df.select(
        F.col("mtime"),
        F.col("event.event_id").alias("event_id"),
        F.col("group.group_city").alias("group_city"),
        F.col("group.group_country").alias("group_country"),
        F.col("group.group_lat").alias("group_lat"),
        F.col("group.group_lon").alias("group_lon"),
        F.col("venue.lat").alias("lat"),
        F.col("venue.lon").alias("lon"),
        topic_names("group").alias("topic_name"),
        F.col("rsvp_id"),
    )


def scoring_input(rsvps: DataFrame, value: str = YES) -> DataFrame:
    """Accepted RSVPs projected to the scoring input (the filter runs first,
    so Catalyst pushes it into the scan)."""
    return project_rsvps(accepted_rsvps(rsvps, value))


def arrival_scoring_rows(records: DataFrame, arrived: str = "timestamp",
                         period_ms: int = PERIOD_MS, value: str = YES) -> DataFrame:
    """Accepted records as scoring rows, batched by when they arrived.

    ``records`` holds the RSVP fields and an arrival timestamp column (the
    log's ``timestamp``, or a feed chunk's ``received_at``); the batch is
    ``floor(epoch ms of arrival / period_ms)``, so one batch can carry RSVPs
    modified long before it.  Works on static and streaming frames.  A record
    without an arrival time stops the job, because it belongs to no batch.
    """
    unknown = F.raise_error(F.lit(f"a record has no {arrived}")).cast("long")
    ok = records.where(is_accepted("response", "mtime", value))
    return ok.select(
        F.coalesce(batch_of(epoch_ms(arrived), period_ms), unknown).alias("batch"),
        "mtime",
        F.col("event.event_id").alias("event_id"),
        topic_names("group").alias("topic_name"),
        "rsvp_id",
    )
