"""Raw capture files of the feed connection: one run of bytes, cut where Spark likes.

A capture file may be larger than any task should read.  Spark's text source reads its
ranges in parallel, here parted at closing braces instead of line ends.  Where a range
begins, nothing tells whether it is inside a string or how many braces are open, so each
piece first reports how it would change either state.  Summing these reports along the
file gives the state at every piece, and then all pieces are framed in parallel.  Objects
that run over the end of a piece are put together from its parts.

Between objects, a capture holds only white space, commas and brackets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwave.functions.framing import balance, pieces
from trendwave.sources.tables import use_small_batches

#: Bytes of a piece, about; a single brace-free run may be longer.
PIECE_BYTES = 1 << 20
PIECES = "file_name string, file_size long, range long, piece int, bytes binary, turns boolean, outside int, inside int"


def read_captures(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The bytes of capture files up to each closing brace, with where they were read.

    ``path`` is a folder or pattern; as a stream, new files are read as they land.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").options(**{"lineSep": "}", **options})
    if streaming:
        reader = reader.schema(T.StructType([T.StructField("value", T.StringType())]))
    place = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_block_start")]
    return reader.load(path).select(F.col("value").cast("binary").alias("part"), *place)


def _in_pieces(piece_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, number, held, size = None, 0, [], 0

        def piece() -> pa.RecordBatch:
            data = b"".join(held)
            row = (*place, number, data, *balance(data))
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names=names)

        names = ["file_name", "file_size", "range", "piece", "bytes", "turns", "outside", "inside"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int32(), pa.int32()]
        for batch in batches:
            for part, *at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != place or size >= piece_bytes:
                    if held:
                        yield piece()
                    number, held, size = (number + 1 if at == place else 0), [], 0
                    place = at
                held += [part, b"}"]
                size += len(part) + 1
        if held:
            yield piece()
    return run


def store_pieces(parts: DataFrame, path: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Write the bytes that :func:`read_captures` gave in pieces to ``path``, and read them back."""
    use_small_batches(parts.sparkSession)
    parts.mapInArrow(_in_pieces(piece_bytes), PIECES).write.mode("overwrite").parquet(path)
    return parts.sparkSession.read.schema(PIECES).parquet(path)


def _framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            data = r["bytes"][:-1] if r["cut"] else r["bytes"]
            found = list(pieces(data, r["depth"], r["in_string"]))
            yield pa.record_batch({
                "file_name": pa.array([r["file_name"]] * len(found), pa.string()),
                "at": pa.array([r["start"] + start for start, *_ in found], pa.int64()),
                "object": pa.array([data[start:end] for start, end, *_ in found], pa.binary()),
                "opens": pa.array([opens for _, _, opens, _ in found], pa.bool_()),
                "closes": pa.array([closes for *_, closes in found], pa.bool_())})


def frame_captures(stored: DataFrame) -> DataFrame:
    """One row per JSON object of the pieces of whole files: ``file_name`` (its path), ``start`` (the
    position of its first brace in the file), its exact bytes and ``complete``."""
    before = Window.partitionBy("file_name").orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    length = F.octet_length("bytes").cast("long")
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    # A brace was added after the last part too, and the reader drops a byte-order mark.
    spare = F.col("file_size") - F.sum("length").over(whole)
    last = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("range"), F.desc("piece"))) == 1
    states = (stored.select("file_name", "file_size", "range", "piece", length.alias("length"), F.col("turns").cast("int").alias("turns"), "outside", "inside")
              .withColumn("in_string", sum_before("turns") % 2 == 1)
              .withColumn("deeper", F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside")))
              .select("file_name", "range", "piece", "in_string", sum_before("deeper").cast("int").alias("depth"),
                      (sum_before("length") + F.when(spare >= 2, 3).otherwise(0)).alias("start"), (last & spare.isin(-1, 2)).alias("cut")))
    schema = "file_name string, at long, object binary, opens boolean, closes boolean"
    found = (stored.select("file_name", "range", "piece", "bytes").join(states, ["file_name", "range", "piece"])
             .select("file_name", "bytes", "in_string", "depth", "start", "cut").mapInArrow(_framed, schema))
    within = found.where("opens AND closes").select("file_name", F.col("at").alias("start"), "object", F.lit(True).alias("complete"))
    own = F.last(F.when(F.col("opens"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file_name").orderBy("at"))
    parts = F.sort_array(F.collect_list(F.struct("at", "object", "closes")))
    joined = F.aggregate(F.col("parts.object"), F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b))
    over = (found.where("NOT (opens AND closes)").withColumn("start", own).groupBy("file_name", "start").agg(parts.alias("parts"))
            .select("file_name", "start", joined.alias("object"), F.element_at("parts.closes", -1).alias("complete")))
    return within.unionByName(over)
