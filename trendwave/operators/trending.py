"""Rank what is trending: scores decayed to one shared time, topic scores, top k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwave.defaults import ALPHA, PERIOD_MS
from trendwave.functions.scalars import decay_factor, elapsed_periods


def latest_time(scores: DataFrame, col: str = "last_mtime") -> int | None:
    """The largest value of ``col``: one scalar computed by a distributed aggregate."""
    return scores.agg(F.max(col).alias("m")).first()["m"]


def scores_as_of(scores: DataFrame, as_of: int | None = None, key: str = "event_id",
                 period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Decay every key's final score to one shared time ``as_of``.

    ``as_of`` defaults to the largest ``last_mtime``, so the freshest key keeps
    its score and stale keys lose weight before ranking.  Finding it needs
    the scores twice, so they are first checkpointed (one row per key, in
    the session's checkpoint folder): the upstream job runs once, and both
    the scalar and the result read the stored rows.
    """
    if as_of is None:
        scores = scores.checkpoint(eager=True)
        as_of = latest_time(scores)
    at = F.lit(as_of).cast("long")
    k = elapsed_periods("last_mtime", at, period_ms)
    return scores.select(
        key,
        (F.col("score") * decay_factor(k, alpha)).alias("score"),
        "last_mtime",
        at.alias("as_of"),
        *keep,
    )


def topic_scores(event_scores: DataFrame) -> DataFrame:
    """Sum the (as-of) scores of the events that carry each topic.

    ``event_scores`` has one row per event with ``score`` and ``topics``.
    Each event counts once per distinct non-null topic name of its topic
    list; names are compared exactly.  The explode is followed by a partial
    aggregation, so only one row per topic and task is shuffled.
    """
    names = F.array_distinct(F.filter("topics", lambda x: x.isNotNull()))
    return (event_scores.select(F.explode(names).alias("topic"), "score")
                     .groupBy("topic")
                     .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("events")))


def top_trending(scores: DataFrame, k: int = 10, key: str = "event_id",
                 score: str = "score", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` rows with the highest score, ties by key (nulls last), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no full sort or shuffle of the input.
    """
    order = [F.desc(score), F.asc_nulls_last(key)]
    top = scores.select(key, score, *keep).orderBy(*order).limit(k)
    # The ranking window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, score, *keep)


def top_per_group(scores: DataFrame, group: str, k: int = 3, key: str = "event_id",
                  score: str = "score", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` best keys within each group, ranked 1..k.

    A rank filter over a window lets Spark apply a per-partition group limit
    before the shuffle, so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc_nulls_last(key))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select(group, "rank", key, score, *keep))
