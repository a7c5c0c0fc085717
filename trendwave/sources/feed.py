"""The raw RSVP feed: landed chunks of bytes holding JSON objects.

A chunk is whatever one read of the feed connection returned; it holds one
or more whole objects and, at worst, the start of an unfinished one (each
landed chunk is framed on its own, since tasks share no buffer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwave.functions.framing import split_batches
from trendwave.functions.json_records import parse_records
from trendwave.schema import RSVP
from trendwave.sources.tables import spread
from trendwave.sources.workspace import new_folder

CHUNK_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
#: Columns of a rejected object.
QUARANTINE_COLUMNS = ["chunk_id", "object_no", "file_name", "received_at", "text", "complete", "reason"]


def read_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
              schema: T.StructType = CHUNK_SCHEMA, **options) -> DataFrame:
    """Landed feed chunks, as a table or as a stream of newly landed files.

    ``fmt="text"`` reads JSON-lines files, one line per row.  Raw capture files are read
    by :func:`trendwave.sources.captures.read_captures`.
    """
    if streaming:
        reader = spark.readStream.format(fmt).options(**options)
        return reader.schema(TEXT_SCHEMA if fmt == "text" else schema).load(path)
    return spark.read.format(fmt).options(**options).load(path)


def decode_utf8(df: DataFrame, col: str = "payload", name: str = "text") -> DataFrame:
    """Bytes as UTF-8 text; each maximal ill-formed sequence becomes one U+FFFD.

    Valid bytes (white space, escapes, a byte-order mark) are kept as they are.
    """
    return df.withColumn(name, F.make_valid_utf8(F.col(col).cast("string")))


def split_json_objects(df: DataFrame, col: str = "payload", keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per JSON object of each payload: ``object_no`` (from 0), the
    object's exact bytes and ``complete`` (false for an unfinished tail).

    Framing is a byte scan per payload, so it runs in ``mapInArrow`` over
    Arrow batches, in parallel over payloads; blank payloads give no rows.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != col])
    df = spread(df)
    out = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("object_no", T.IntegerType()),
        T.StructField("object", T.BinaryType()),
        T.StructField("complete", T.BooleanType()),
    ])
    return df.select(*keep, col).mapInArrow(split_batches(col, keep), out)


def parse_rsvps(objects: DataFrame, col: str = "text") -> DataFrame:
    """Typed RSVP records from JSON text: adds ``record``, ``ok`` and ``reason``.

    ``ok`` is false for text that is not one JSON object matching the RSVP
    types (see :mod:`trendwave.functions.json_records`); such rows get a null
    record and a short ``reason``.
    """
    return parse_records(objects, col, RSVP)


def parse_feed_objects(objects: DataFrame) -> DataFrame:
    """Decode framed objects as UTF-8 and parse them; unfinished tails are not ok."""
    text = decode_utf8(objects, "object", "text")
    parsed = parse_rsvps(text)
    return (parsed.withColumn("ok", F.col("ok") & F.col("complete"))
                  .withColumn("reason", F.when(~F.col("complete"), F.lit("unfinished object"))
                                         .otherwise(F.col("reason")))
                  .withColumn("record", F.when(F.col("ok"), F.col("record"))))


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Accepted records only; the complement is the rejects table."""
    return parsed.where(F.col("ok"))


def rejects(parsed: DataFrame) -> DataFrame:
    """Objects that failed framing or validation (the quarantine)."""
    return parsed.where(~F.col("ok"))


def reject_summary(chunks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Framed, accepted, rejected and unfinished objects per landed file.

    Files whose chunks hold no objects appear with zeros; both sides are
    aggregated to one row per file before a sort-merge join (no broadcast,
    since the number of files has no bound).
    """
    per_file = chunks.groupBy("file_name").agg(F.count(F.lit(1)).alias("chunks"))
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected"),
        F.count(F.when(~F.col("complete"), 1)).alias("unfinished"))
    joined = per_file.join(counts.hint("merge"), per_file["file_name"].eqNullSafe(counts["file_name"]),
                           "left")
    zero = F.lit(0).cast("long")
    return joined.select(per_file["file_name"], "chunks",
                         *[F.coalesce(counts[c], zero).alias(c)
                           for c in ("objects", "accepted", "rejected", "unfinished")])


def _print_rows(records: DataFrame) -> None:
    records.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreach(lambda row: print(row[0]))


def preview_records(records: DataFrame, checkpoint: str | None = None):
    """Print every decoded record as JSON instead of publishing it.

    Each task prints its own records where it runs, so nothing is gathered on the
    driver; in local mode that is the console.  A streaming frame prints every
    micro-batch and returns the ``StreamingQuery``, checkpointed under the shared
    work folder unless ``checkpoint`` is given.
    """
    if records.isStreaming:
        checkpoint = checkpoint or new_folder(records.sparkSession, "preview")
        return (records.writeStream.foreachBatch(lambda batch, _: _print_rows(batch))
                       .option("checkpointLocation", checkpoint).start())
    _print_rows(records)
    return None
