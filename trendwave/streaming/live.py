"""A live top-k of keys by current score, refreshed after every micro-batch.

The input is a score changelog stream (see :mod:`trendwave.streaming.scores`).  Every key's
latest changelog row (greatest ``rsvp_count``, then greatest batch) is kept in a table that
is split by a hash of the key.  A micro-batch reads and rewrites only the buckets of the keys
it touches.  Of each bucket, the rows that can make the ranking are kept apart; the new
ones of the touched buckets join those of the others, and the top ``k`` of these few rows
replaces the previous ranking.  The micro-batch's changelog rows are also appended to a
changelog table.

All writes of micro-batch ``N`` go to folders named for ``N`` and are overwritten on a
retry, so the sink is idempotent; versions this run made and no longer needs are removed
as it goes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwave.defaults import ALPHA, PERIOD_MS
from trendwave.operators.scoring import final_states
from trendwave.operators.trending import scores_as_of, top_trending
from trendwave.sources.sinks import batch_folder, foreach_batch
from trendwave.sources.workspace import list_subfolders, remove_own_folder

#: Buckets of the table of latest rows.  It must not change while a checkpoint lives.
BUCKETS = 64


def _before(names: list[str], batch_id: int) -> int | None:
    """The greatest version of the folders ``v=<batch>`` that is older than ``batch_id``."""
    versions = [int(name[2:]) for name in names if name.startswith("v=") and name[2:].isdigit()]
    return max((v for v in versions if v < batch_id), default=None)


def contenders(latest: DataFrame, k: int, key: str, shared_time: bool) -> DataFrame:
    """The rows of each ``bucket`` that are among its top ``k``, now or at any later time.

    With ``shared_time``, all scores decay by whole periods since their own last time.  A key
    is then ahead of another for good once it leads by more than one period's decay.  The
    latest keys stay as well, since they set the time that all scores are compared at.
    """
    if not shared_time:
        order = Window.partitionBy("bucket").orderBy(F.desc("score"), F.asc_nulls_last(key))
        return latest.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")
    lead = F.log("score") / -math.log(1 - ALPHA) + F.col("last_mtime") / PERIOD_MS
    order = Window.partitionBy("bucket").orderBy(F.desc("_lead"))
    placed = latest.withColumn("_lead", lead).withColumn("_place", F.row_number().over(order))
    whole = Window.partitionBy("bucket")
    least, newest = F.min(F.when(F.col("_place") <= k, F.col("_lead"))).over(whole), F.max("last_mtime").over(whole)
    return (placed.withColumns({"_least": least, "_newest": newest})
            .where("_lead >= _least - 1.001 OR last_mtime = _newest").drop("_lead", "_place", "_least", "_newest"))


def live_top_k(changelog: DataFrame, root: str, checkpoint: str, k: int = 10, key: str = "event_id",
               trigger: dict | None = None, shared_time: bool = False, buckets: int = BUCKETS) -> StreamingQuery:
    """Start keeping ``<root>/ranking`` equal to the top ``k`` keys by current score.

    Also writes ``<root>/changelog`` (all changelog rows) and ``<root>/latest/bucket=<n>``
    (each key's latest row).  With ``shared_time`` scores are first decayed to the latest time
    of all keys.
    """
    made: dict[str, list[str]] = {}

    def replaced(spark, group: str, path: str) -> None:
        paths = made.setdefault(group, [])
        if path not in paths:
            paths.append(path)
        # A retry of this batch reads the previous version again, so keep it.
        while len(paths) > 2:
            remove_own_folder(spark, paths.pop(0))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(batch_folder(f"{root}/changelog", batch_id))
        rows = final_states(spark.read.parquet(batch_folder(f"{root}/changelog", batch_id)), key)
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
        touched = [r.bucket for r in rows.select(bucket).distinct().collect()]  # at most one row per bucket
        older = {b: _before(list_subfolders(spark, f"{root}/latest/bucket={b}"), batch_id) for b in touched}
        paths = [f"{root}/latest/bucket={b}/v={v}" for b, v in older.items() if v is not None]
        if paths:
            rows = final_states(rows.unionByName(spark.read.schema(rows.schema).parquet(*paths)), key)
        # One task writes a bucket; else every task would add a file to each.
        (rows.withColumns({"bucket": bucket, "v": F.lit(batch_id)}).repartition("bucket").write.partitionBy("bucket", "v")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{root}/latest"))
        new = [f"{root}/latest/bucket={b}/v={batch_id}" for b in touched]
        best = f"{root}/contenders/v={batch_id}"
        previous = _before(list_subfolders(spark, f"{root}/contenders"), batch_id)
        latest = spark.read.schema(rows.schema).parquet(*new).withColumn("bucket", bucket) if new else rows.withColumn("bucket", bucket)
        found = contenders(latest, k, key, shared_time)
        if previous is not None:
            kept = spark.read.schema(found.schema).parquet(f"{root}/contenders/v={previous}")
            found = found.unionByName(kept.where(~F.col("bucket").isin(touched)))
        found.write.mode("overwrite").parquet(best)
        ranked = spark.read.schema(found.schema).parquet(best)
        if shared_time and not ranked.isEmpty():
            ranked = scores_as_of(ranked, ranked.agg(F.max("last_mtime")).first()[0], key)
        top_trending(ranked, k, key).write.mode("overwrite").parquet(f"{root}/ranking")
        for b, path in zip(touched, new, strict=True):
            replaced(spark, f"bucket {b}", path)
        replaced(spark, "contenders", best)

    return foreach_batch(changelog, update, checkpoint, trigger)
