"""Mix sources to target weights along a curriculum.

Each source has a weight that may change over the course of training.  Its share of
the mix follows from the integral of its weight, and the point of training at which
its n-th word is read follows from inverting that integral.  Documents are then
sorted by the position of their first reading.  All steps are built-in expressions.

Word offsets within a source come from sums per (source, slice) and a running sum
inside each slice, so a source that holds most rows is spread over all its slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwave.sources import read_table

#: Slices that each source's documents are dealt to by a hash.
SLICES = 1024
#: Most readings of a document.
MOST_READINGS = 2
#: Words of the mix per word of input.
MIX_SHARE = 1.5


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space: each, with the space after it, becomes one character."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.char_length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")).cast("long")


def source_targets(sources: DataFrame, share: float = MIX_SHARE, most_readings: int = MOST_READINGS) -> DataFrame:
    """Add ``target`` to ``source, source_size, start_weight, end_weight``.

    The mean weights share ``share`` of all words.  A source stops at
    ``most_readings`` times its size and the others take over the excess by
    weight.  Sorted by size per weight, the sources that stop come first, so one
    running sum finds the common level of the others.  One row per source.
    """
    whole, before = Window.partitionBy(), Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    caps = sources.withColumns({"_weight": (F.col("start_weight") + F.col("end_weight")) / 2, "_cap": F.lit(float(most_readings)) * F.col("source_size")})
    level = caps.withColumn("_level", (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                            / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    common = F.max(F.when(F.col("_cap") >= F.col("_weight") * F.col("_level"), F.col("_level"))).over(whole)
    return (level.withColumn("_common", common)
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_weight") * F.col("_common"), F.col("_cap"))))
            .drop("_weight", "_cap", "_level", "_common"))


def alternating_weights(sources: DataFrame) -> DataFrame:
    """Mean weights 5, 2, 1, repeating by source name (null last).  The heavy
    sources fade over the training and the light ones grow."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda *values: F.element_at(F.array(*map(F.lit, values)), (place % 3 + 1).cast("int"))
    return sources.withColumns({"start_weight": pick(7.5, 2.0, 0.5), "end_weight": pick(2.5, 2.0, 1.5)})


def mix(docs: DataFrame, weigh=alternating_weights, share: float = MIX_SHARE, most_readings: int = MOST_READINGS,
        text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` in training order, with a struct ``mix``.

    It has ``size`` (words), ``source_size``, ``target`` (words the mix takes from
    the source), ``taken`` (words it takes from the document, repeats counted) and
    ``positions`` (of each reading in the training, 0 to 1).  Documents that are
    not read come first with no positions.  ``weigh`` adds ``start_weight`` and
    ``end_weight`` to a table with one row per source.

    A null text has no words; null sources are one source.  Repeated rows are read
    as separate documents.  The order within a source comes from a hash of the
    row, so a rerun gives the same mix.  An existing column ``mix`` is replaced,
    and an empty table gives an empty result.
    """
    own = [c for c in docs.columns if c != "mix"]
    order = F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if c in own and not kind.startswith("map")))
    dealt = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("doc"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), order.alias("order"))
    dealt = dealt.withColumn("slice", F.pmod("order", F.lit(SLICES)))
    slices = dealt.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = source_targets(weigh(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))), share, most_readings)
    starts = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("slice_start"))
    known = starts.alias("a").join(sources.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select("a.*", "source_size", "target", "start_weight", "end_weight")
    running = F.coalesce(F.sum("size").over(Window.partitionBy("source", "slice").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (dealt.withColumn("before", running).alias("a")
              .join(known.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.slice") == F.col("b.slice")))
              .select("doc", "size", "source_size", "target", "start_weight", "end_weight", (F.col("before") + F.col("slice_start")).alias("start")))
    words, total = F.floor("target"), F.greatest("source_size", F.lit(1))
    full = F.floor(words / total)
    partly = F.greatest(F.least(words - full * total - F.col("start"), F.col("size")), F.lit(0))
    readings = F.when(F.col("size") > 0, full + (partly > 0).cast("long")).otherwise(0)
    placed = placed.withColumns({"taken": (full * F.col("size") + partly).cast("long"), "readings": readings})
    a, b = F.col("start_weight"), F.col("end_weight")

    def position(offset: Column) -> Column:
        """Where the integral of the weight reaches the offset's share of the target."""
        reached = offset / F.col("target") * (a + b) / 2
        return F.when(reached <= 0, 0.0).otherwise(2 * reached / (a + F.sqrt(F.greatest(a * a + 2 * (b - a) * reached, F.lit(0.0)))))

    positions = F.when(F.col("readings") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("readings") - 1), lambda k: position(F.col("start") + k * F.col("source_size")))).otherwise(F.array().cast("array<double>"))
    mixed = placed.withColumn("mix", F.struct("size", "source_size", "target", "taken", positions.alias("positions")))
    # Documents that are never read have no position; their place in the source spreads them over the sort's tasks.
    return mixed.orderBy(F.get("mix.positions", F.lit(0)), "start").select("doc.*", "mix")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """What a mix of all ``documents`` takes from each, in training order."""
    mixed = mix(read_table(spark, table_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.positions")


def in_training_order(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix reads it, sorted by position."""
    read = mix(docs).select(*(F.col(f"`{c}`") for c in docs.columns if c != "mix"), F.explode("mix.positions").alias("_position"))
    return read.orderBy("_position").drop("_position")
