"""Choose a decay period by how well past scores foretell the next hour.

At every full hour the keys are ranked by their score so far, once for each period,
and compared with the keys that then collect the most rows in the hour that follows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwave.functions.scalars import batch_of, decay_factor, elapsed_periods
from trendwave.operators.scoring import batch_summary, score_history, with_batch
from trendwave.operators.trending import top_per_group

HOUR_MS = 3_600_000


def backtest_periods(rows: DataFrame, periods_ms: tuple[int, ...], key: str = "event_id", k: int = 10) -> DataFrame:
    """``hours`` tested, top keys of those hours (``outcomes``), how many of them the
    scores ranked among their own top ``k`` (``hits``), and ``hit_rate``, per period.

    ``rows`` has one row per accepted RSVP: ``key``, ``mtime`` and ``rsvp_id``.  Every period
    must divide an hour, so no batch reaches over a forecast.  An hour is tested if it has
    rows and earlier ones exist; without any, all counts are 0 and the rate is null.

    The rows are counted once, per key and shortest common batch, and stored; every period starts
    from those counts.  A key's score is carried to each later hour with rows until
    the key changes, and each task passes on only its ``k`` best keys of an hour.
    """
    if any(HOUR_MS % p for p in periods_ms):
        raise ValueError("every period must divide an hour")
    counts = batch_summary(with_batch(rows.where(F.col(key).isNotNull()), period_ms=math.gcd(*periods_ms)), key, topics=None).checkpoint()
    hour = batch_of("last_mtime", HOUR_MS).alias("hour")
    active = counts.groupBy(key, hour).agg(F.sum("n").alias("n"))
    # One row per hour that has rows, numbered from 1, so long gaps between hours cost nothing.
    hours = active.select("hour").distinct().select(
        "hour", F.row_number().over(Window.orderBy("hour")).alias("at"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last")).checkpoint()
    outcomes = top_per_group(active, "hour", k, key, "n").join(hours, "hour").where("at > 1").select("at", key)
    until = F.coalesce(F.lead("at").over(Window.partitionBy(key).orderBy("at")), "last")
    spans = active.join(hours, "hour").select(key, "hour", "at", until.alias("until")).where("at < until").checkpoint()

    def scores(period: int) -> DataFrame:
        summary = counts.groupBy(key, batch_of("last_mtime", period).alias("batch")).agg(
            F.sum("n").alias("n"), F.max("last_mtime").alias("last_mtime"))
        states = score_history(summary, key, period_ms=period).groupBy(key, hour).agg(
            F.max_by(F.struct("score", "last_mtime"), "batch").alias("state"))
        carried = states.join(spans, [key, "hour"]).select(key, "state.*", F.explode(F.sequence(F.col("at") + 1, F.col("until").cast("int"))).alias("at"))
        periods = elapsed_periods("last_mtime", F.col("hour") * HOUR_MS, period)
        return carried.join(hours, "at").select(
            F.struct(F.lit(period).cast("long").alias("period_ms"), "at").alias("forecast"), key, (F.col("score") * decay_factor(periods)).alias("score"))

    best = top_per_group(reduce(DataFrame.unionAll, map(scores, periods_ms)), "forecast", k, key)
    hits = best.select("forecast.*", key).join(outcomes, ["at", key]).groupBy("period_ms").agg(F.count(F.lit(1)).alias("hits"))
    tested = outcomes.agg(F.countDistinct("at").alias("hours"), F.count(F.lit(1)).alias("outcomes"))
    periods = F.explode(F.array(*(F.lit(p).cast("long") for p in periods_ms)))
    found = F.coalesce("hits", F.lit(0).cast("long"))
    return tested.select(periods.alias("period_ms"), "*").join(hits, "period_ms", "left").select(
        "period_ms", "hours", "outcomes", found.alias("hits"), F.when(F.col("outcomes") > 0, found / F.col("outcomes")).alias("hit_rate"))
