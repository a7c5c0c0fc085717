"""Exponentially decayed scores over stored tables.

The input of every operator here is one row per accepted RSVP with a key
column, a batch column, the modification time, the tie-breaking RSVP id and
(optionally) the topic list.  ``batch_summary`` reduces it to one row per key
and batch with a partial (map-side) aggregation, so a hot key that holds a
large share of all rows becomes at most one row per batch before any
per-key work happens.

``decayed_scores`` computes each key's final score in closed form with
built-in window functions, no Python.  Unrolled, the step rule gives::

    score = sum_i alpha * n_i * (1 - alpha) ** age_i,
    age_i = sum of the periods k_j of the key's later batches j > i

and ``age_i`` is the key's total minus the running sum.  ``score_history``
needs the state after every batch and runs the sequential step over sorted rows; it
is also the exact path when late batches can make the period count negative enough
to overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwave.defaults import ALPHA, PERIOD_MS
from trendwave.functions.decay_fold import fold_sorted
from trendwave.functions.scalars import batch_of, decay_factor, elapsed_periods


def with_batch(df: DataFrame, time: str = "mtime", period_ms: int = PERIOD_MS,
               name: str = "batch") -> DataFrame:
    """Add the batch number ``floor(time / period_ms)`` of each row."""
    return df.withColumn(name, batch_of(time, period_ms))


def batch_summary(rows: DataFrame, key: str = "event_id", batch: str = "batch",
                  time: str = "mtime", tie: str = "rsvp_id",
                  topics: str | None = "topic_name", mode: str = "all") -> DataFrame:
    """One row per (key, batch): ``n``, ``last_mtime`` and the first row's topics.

    The first row is the one with the least ``(time, tie)``; remaining ties go
    to the least topic list, element by element with nulls first, so the
    result does not depend on the order rows arrive in.  ``mode="first"``
    counts only that first row (``n = 1``, ``last_mtime`` = its time), which
    reproduces a state function that sees one row per batch.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.max(time).alias("last_mtime")]
    need_first = topics is not None or mode == "first"
    if need_first:
        fields = [F.col(time).alias("t"), F.col(tie).alias("tie")]
        if topics is not None:
            fields.append(F.col(topics).alias("topics"))
        aggs.append(F.min(F.struct(*fields)).alias("_first"))
    out = rows.groupBy(key, batch).agg(*aggs)
    if mode == "first":
        out = out.withColumn("n", F.lit(1).cast("long")).withColumn("last_mtime", F.col("_first.t"))
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}; use 'all' or 'first'")
    cols = [key, batch, "n", "last_mtime"]
    if topics is not None:
        out = out.withColumn("topics", F.col("_first.topics"))
        cols.append("topics")
    return out.select(*cols)


def running_counts(summary: DataFrame, key: str = "event_id", batch: str = "batch") -> DataFrame:
    """Undecayed lifetime count of accepted rows per key after every batch."""
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return summary.select(key, batch, "n", F.sum("n").over(w).alias("rsvp_count"))


def decay_steps(summary: DataFrame, key: str = "event_id", batch: str = "batch",
                period_ms: int = PERIOD_MS, alpha: float = ALPHA) -> DataFrame:
    """Periods since the key's previous batch, and the resulting decay factor.

    The previous time of a key's first batch is 0, so its factor underflows
    to 0.0, which is harmless because the score before it is zero.
    """
    w = Window.partitionBy(key).orderBy(batch)
    prev = F.coalesce(F.lag("last_mtime").over(w), F.lit(0).cast("long"))
    periods = elapsed_periods(prev, "last_mtime", period_ms)
    return (summary.select(key, batch, periods.alias("periods"))
                   .withColumn("decay", decay_factor("periods", alpha)))


def decayed_scores(summary: DataFrame, key: str = "event_id", batch: str = "batch",
                   period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                   late: str = "rewind") -> DataFrame:
    """Final score state per key, in closed form (built-in window functions).

    ``late="rewind"`` lets a late batch move the clock back, as the stream
    does; ``late="clamp"`` keeps the clock at the largest time seen, so every
    period count is non-negative.  The closed form equals the step rule while
    scores stay finite; a table whose batches can run far behind their times
    should use :func:`final_states` of :func:`score_history` instead.
    """
    w = Window.partitionBy(key).orderBy(batch)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key)
    t = F.col("last_mtime")
    if late == "clamp":
        t = F.max("last_mtime").over(running)
    elif late != "rewind":
        raise ValueError(f"unknown late policy {late!r}; use 'rewind' or 'clamp'")
    has_topics = "topics" in summary.columns
    staged = summary.withColumn("_t", t)
    prev = F.lag("_t").over(w)
    k = F.when(prev.isNull(), F.lit(0).cast("long")).otherwise(elapsed_periods(prev, "_t", period_ms))
    staged = (staged.withColumn("_k", k)
                    .withColumn("_cum", F.sum("_k").over(running))
                    .withColumn("_total", F.sum("_k").over(whole))
                    .withColumn("_rn", F.row_number().over(w))
                    .withColumn("_rows", F.count(F.lit(1)).over(whole)))
    term = F.lit(float(alpha)) * F.col("n") * decay_factor(F.col("_total") - F.col("_cum"), alpha)
    staged = (staged.withColumn("score", F.sum(term).over(whole))
                    .withColumn("rsvp_count", F.sum("n").over(whole)))
    out = staged.where(F.col("_rn") == F.col("_rows"))
    cols = [key] + (["topics"] if has_topics else []) + [
        "score", F.col("_t").alias("last_mtime"), "rsvp_count"]
    return out.select(*cols)


def score_history(summary: DataFrame, key: str = "event_id", batch: str = "batch",
                  period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                  late: str = "rewind") -> DataFrame:
    """Score state of each key after every batch (the changelog a stream emits).

    The batch summary is dealt by key and sorted by batch, and the sequential step
    runs over the sorted rows as they stream past, so a task holds one state and one
    record batch and never a key's whole history.  Topic lists pass through unread.
    """
    topics = F.col("topics") if "topics" in summary.columns else F.lit(None).cast("array<string>")
    staged = summary.select(key, batch, "n", "last_mtime", topics.alias("topics"))
    schema = T.StructType([staged.schema[c] for c in (key, batch, "topics")] + [
        T.StructField("score", T.DoubleType()), T.StructField("last_mtime", T.LongType()), T.StructField("rsvp_count", T.LongType())])
    ordered = staged.repartition(key).sortWithinPartitions(key, batch)
    return ordered.mapInArrow(fold_sorted(key, period_ms, alpha, late), schema)


def final_states(history: DataFrame, key: str = "event_id", batch: str = "batch") -> DataFrame:
    """Each key's last changelog row.

    The row with the greatest ``rsvp_count`` wins (it grows with every batch),
    then the greatest batch; ``last_mtime`` is no guide since it can move back.
    """
    w = Window.partitionBy(key).orderBy(F.desc("rsvp_count"), F.desc(batch))
    return (history.withColumn("_rn", F.row_number().over(w))
                   .where(F.col("_rn") == 1).drop("_rn"))
