"""Sketch-based answers with stated error bounds.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
which are exact while a group is small and otherwise keep a fixed amount of
memory per group; quantiles use Spark's ``percentile_approx``; heavy hitters
use Misra-Gries summaries built per partition and merged by summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error ~1.04 / 2**(LG_K/2),
# about 1.6% for 12, so 5% is more than three standard errors.
LG_K = 12


def approx_distinct(df: DataFrame, key: str, value: str, lg_k: int = LG_K,
                    name: str = "distinct") -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key``, plus the exact row count.

    The sketch is partially aggregated on each task, so a hot key ships one
    sketch per task instead of its rows.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(name),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_quantiles(df: DataFrame, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile ``q`` with a value of ``col`` whose rank error is at
    most ``1 / accuracy`` of the row count."""
    arr = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("score"))
    return arr.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.score").alias(col))


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        seen = 0
        for batch in batches:
            values = batch.column(0)
            seen += len(values)
            vc = values.value_counts()
            for item, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[item] = counts.get(item, 0) + n
            if len(counts) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter and
                # drop those that reach zero: each estimate falls short of the true
                # count by at most seen / (capacity + 1).
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        items = list(counts.items())
        yield pa.RecordBatch.from_pydict({
            "item": [k for k, _ in items] + [None],
            "est": [v for _, v in items] + [0],
            "seen": [0] * len(items) + [seen],
        }, schema=pa.schema([("item", pa.string()), ("est", pa.int64()), ("seen", pa.int64())]))
    return summarise


def heavy_hitters(values: DataFrame, col: str, report: float = 0.01, error: float = 0.001,
                  name: str = "item") -> DataFrame:
    """Items whose share of ``col`` values is at least ``report``.

    Each partition keeps a Misra-Gries summary of ``ceil(2 / error)``
    counters (memory bounded whatever the data size); the summaries are added
    up per item across partitions, which keeps every estimate within
    ``error / 2`` of the true share, below it.  Items are reported from an
    estimated share of ``0.75 * report``, half way between ``report / 2`` and
    ``report``: while ``error < report / 2`` every item at or above ``report``
    is reported and none below ``report / 2``.  The merged summaries (at most
    ``capacity`` rows per partition) are checkpointed, so the total and the
    report read them once.
    """
    capacity = int(2.0 / error) + 1
    summaries = values.select(F.col(col).cast("string")).mapInArrow(
        _misra_gries(capacity), "item string, est long, seen long")
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("seen").alias("seen"))
    merged = merged.checkpoint(eager=True)
    total = merged.agg(F.sum("seen").alias("n")).first()["n"] or 0
    cutoff = 0.75 * report * total
    out = merged.where(F.col("item").isNotNull() & (F.col("est") >= F.lit(cutoff)))
    return out.select(F.col("item").alias(name), F.col("est").alias("est_rows"))
