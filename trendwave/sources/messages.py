"""Message logs of Avro-encoded RSVP records.

A log row carries ``key`` (random UUID text), ``value`` (one bare Avro datum)
and the log's own columns (``topic``, ``partition``, ``offset``,
``timestamp``...).  The format is a parameter: ``kafka`` on a cluster with a
broker, or a folder of Parquet files with the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwave.defaults import TOPIC
from trendwave.functions import avro
from trendwave.functions.avro_columns import decode_batches
from trendwave.schema import RSVP, RSVP_FIELDS
from trendwave.sources.sinks import batch_folder
from trendwave.sources.tables import spread
from trendwave.sources.workspace import is_folder, is_written, subfolder_times

#: Formats of logs that are kept as folders of files.
FILE_FORMATS = ("parquet", "orc", "json")
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def encode_avro(df: DataFrame, schema: T.StructType = RSVP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode the record columns of ``df`` (the fields of ``schema``) as ``value``.

    Null elements of arrays are left out, since array items cannot be null in
    the wire layout.  ``keep`` columns are passed through.
    """
    record = F.struct(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    staged = spread(df.select(*keep, record.alias("_record")))
    out_schema = T.StructType([staged.schema[c] for c in keep] + [T.StructField("value", T.BinaryType())])
    return staged.mapInArrow(avro.encode_batches(schema, "_record", list(keep)), out_schema)


def decode_avro(df: DataFrame, value_col: str = "value", schema: T.StructType = RSVP,
                out_col: str = "record", mode: str = "FAILFAST", fields=None) -> DataFrame:
    """Decode the first Avro datum of ``value_col`` into struct ``out_col``.

    Bytes after the datum are ignored.  ``mode="FAILFAST"`` stops the job at
    the first null value or value that ends early or holds an invalid union
    branch; ``mode="PERMISSIVE"`` gives such rows a null record and the
    reason in ``decode_error``, for a quarantine.  ``fields`` keeps only
    those top-level fields of the record: the others are read past, not
    built, which is most of the work for wide records.
    """
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"unknown mode {mode!r}; use 'FAILFAST' or 'PERMISSIVE'")
    keep = list(df.columns)
    df = spread(df)
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(out_col, avro.pruned(schema, fields)),
        T.StructField("decode_error", T.StringType())])
    decoded = df.mapInArrow(decode_batches(schema, value_col, keep, out_col, fields), out_schema)
    return failfast(decoded) if mode == "FAILFAST" else decoded


def failfast(decoded: DataFrame) -> DataFrame:
    """Stop the job at the first value that did not decode."""
    return decoded.withColumn(
        "decode_error",
        F.when(F.col("decode_error").isNotNull(),
               F.raise_error(F.concat(F.lit("undecodable message: "), F.col("decode_error")))))


def decode_messages(messages: DataFrame, value_col: str = "value",
                    mode: str = "PERMISSIVE", fields=None) -> DataFrame:
    """Decoded log: the log columns, ``decode_error`` and the RSVP fields
    (only ``fields`` when given).

    Permissive by default, so jobs can quarantine what does not decode.
    """
    decoded = decode_avro(messages, value_col, mode=mode, fields=fields)
    log_cols = [c for c in messages.columns]
    names = [f for f in RSVP_FIELDS if fields is None or f in set(fields)]
    return decoded.select(*log_cols, "decode_error", *[F.col(f"record.`{f}`").alias(f) for f in names])


def to_messages(records: DataFrame, topic: str = TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap encoded records (column ``value``) as log messages with a random key.

    The key is the UTF-8 text of a random version-4 UUID.
    """
    return records.select(F.lit(topic).alias("topic"), F.expr("uuid()").cast("binary").alias("key"),
                          "value", *keep)


def with_log_columns(messages: DataFrame, batch_id: int, created: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with the columns that a broker would add, for a log kept as files.

    Offsets are unique within a partition; those of a later micro-batch are larger.
    ``created`` names the column with a message's time; where it is null, the time is now.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    times = [F.col(created).cast("timestamp")] if created else []
    return messages.withColumns({
        "partition": F.spark_partition_id(), "offset": F.lit(batch_id << 33) + row,
        "timestamp": F.coalesce(*times, F.current_timestamp()), "timestampType": F.lit(0)}).select(*LOG_COLUMNS, *keep)


def publish_batch(messages: DataFrame, batch_id: int, path: str, fmt: str = "parquet",
                  created: str | None = None, keep: tuple[str, ...] = (), **options) -> None:
    """Publish the messages of one micro-batch of a stream; made to be run again after a failure.

    A log kept as files gets them as the folder ``batch_id=<id>`` of ``path``, which a second
    run replaces.  A broker cannot take messages back.  For one, they are stored under ``path``
    first and sent from there, so a second run sends the same keys and values again:
    exact copies, which :mod:`trendwave.streaming.dedup` drops.  ``keep`` names further columns
    for stored messages.
    """
    spark, folder = messages.sparkSession, batch_folder(path, batch_id)
    on_files = fmt in FILE_FORMATS
    if on_files or not is_written(spark, folder):
        with_log_columns(messages, batch_id, created, keep).write.format(fmt if on_files else "parquet").mode("overwrite").save(folder)
    if not on_files:
        write_messages(spark.read.parquet(folder).select("topic", "key", "value"), fmt=fmt, **options)


def read_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                  schema: T.StructType = LOG_SCHEMA, **options) -> DataFrame:
    """Subscribe to a message log as a stream.

    ``fmt="kafka"`` takes the usual ``kafka.bootstrap.servers`` and
    ``subscribe`` options and starts at the latest offsets unless told
    otherwise; file formats read new files of ``path`` as they land, with
    ``maxFilesPerTrigger`` bounding a micro-batch.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def replay_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                    since: dt.datetime | None = None, **options) -> DataFrame:
    """Read a message log from its start as a table, or from the time ``since`` on.

    Of a Parquet log in folders ``batch_id=<id>``, as :func:`publish_batch` writes it, only the
    folders with messages from then on are opened (see :func:`log_times`).
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "kafka":
        start = {"startingOffsets": "earliest"} if since is None else {"startingTimestamp": str(int(since.timestamp() * 1000))}
        return reader.options(**start).load()
    if since is None:
        return reader.load(path)
    times = log_times(spark, path) if fmt == "parquet" else None
    if times is not None:
        # Up to two numbers for each micro-batch that the log has had.
        late = [f"{path}/batch_id={r.batch_id}" for r in times.where(F.col("latest") >= F.lit(since)).select("batch_id").collect()]
        rows = reader.option("basePath", path).load(late) if late else reader.load(path).limit(0)
    else:
        rows = reader.load(path)
    return rows.where(F.col("timestamp") >= F.lit(since))


TIMES = "batch_id long, written long, earliest timestamp, latest timestamp"


def log_times(spark: SparkSession, path: str) -> DataFrame | None:
    """The earliest and latest message of each folder ``batch_id=<id>`` of a Parquet log;
    None for a log without such folders.

    They are kept in ``<path>/_times``, which readers of the log pass over.  A call adds the
    folders that were written, or written again, since the last one, reading only their times.
    """
    written = {int(name[9:]): time for name, time in subfolder_times(spark, path).items() if name.startswith("batch_id=") and name[9:].isdigit()}
    if not written:
        return None
    known = spark.read.schema(TIMES).parquet(f"{path}/_times") if is_folder(spark, f"{path}/_times") else spark.createDataFrame([], TIMES)
    current = spark.createDataFrame(list(written.items()), "batch_id long, written long")
    new = current.join(known, ["batch_id", "written"], "left_anti").collect()
    if new:
        rows = spark.read.option("basePath", path).parquet(*(f"{path}/batch_id={r.batch_id}" for r in new))
        times = rows.groupBy(F.col("batch_id").cast("long").alias("batch_id")).agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))
        times.join(current, "batch_id").select("batch_id", "written", "earliest", "latest").coalesce(1).write.mode("append").parquet(f"{path}/_times")
    return spark.read.schema(TIMES).parquet(f"{path}/_times").join(current, ["batch_id", "written"], "left_semi")


def write_messages(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                   mode: str = "append", **options) -> None:
    """Publish messages: to Kafka (no transactions), or appended to a file log."""
    writer = messages.write.format(fmt).mode(mode).options(**options)
    if path:
        writer.save(path)
    else:
        writer.save()
