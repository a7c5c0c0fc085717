"""Jobs over the landed feed ``feed_chunks``: framing, decoding, validation,
quarantine and ingestion into the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.defaults import PERIOD_MS, TOPIC
from trendwave.operators import scoring
from trendwave.operators.prepare import arrival_scoring_rows
from trendwave.schema import RSVP_FIELDS
from trendwave.sources import feed as src
from trendwave.sources import messages as log
from trendwave.sources.tables import read_table
from trendwave.sources.workspace import new_folder


def _chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "feed_chunks")


def framed_objects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every JSON object of every chunk, with its chunk's columns."""
    return src.split_json_objects(_chunks(spark, table_dir))


def split_feed_objects(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per framed object: chunk, position, exact bytes, completeness."""
    return framed_objects(spark, table_dir).select("chunk_id", "object_no", "object", "complete")


def decode_feed_utf8(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every chunk's payload as valid UTF-8 text."""
    return src.decode_utf8(_chunks(spark, table_dir).select("chunk_id", "payload")).select("chunk_id", "text")


def parsed_objects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Framed objects decoded and checked: ``ok``, ``reason`` and the typed ``record``."""
    return src.parse_feed_objects(framed_objects(spark, table_dir))


def parse_feed_objects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation verdict of every framed object, with the record's fields when accepted."""
    return parsed_objects(spark, table_dir).select(
        "chunk_id", "object_no", "complete", "ok", "reason",
        *[F.col(f"record.`{f}`").alias(f) for f in RSVP_FIELDS])


def land_feed_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted feed objects as typed RSVP rows, with where and when they arrived."""
    ok = src.drop_malformed(parsed_objects(spark, table_dir))
    return ok.select("chunk_id", "object_no", "file_name", "received_at",
                     *[F.col(f"record.`{f}`").alias(f) for f in RSVP_FIELDS])


def feed_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine: every object that failed framing or validation."""
    return src.rejects(parsed_objects(spark, table_dir)).select(
        "chunk_id", "object_no", "file_name", "received_at", "text", "complete", "reason")


def feed_reject_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Framed, accepted, rejected and unfinished objects per landed file."""
    chunks = _chunks(spark, table_dir)
    return src.reject_summary(chunks.select("file_name"), parsed_objects(spark, table_dir))


def preview_decoded_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Print every decoded feed record instead of publishing it, and return the records."""
    records = land_feed_records(spark, table_dir)
    src.preview_records(records)
    return records


PARSED_COLUMNS = ["chunk_id", "object_no", "file_name", "received_at", "text", "complete",
                  "reason", "ok", "record"]


def parse_once(spark: SparkSession, table_dir: str, root: str) -> DataFrame:
    """Frame and parse the feed once, into a table under ``root``.

    Jobs with two outputs (accepted records and the quarantine) read this
    table twice instead of framing and parsing the feed twice; it also cuts
    the lineage, so a lost executor re-reads it rather than re-parsing.
    """
    parsed_objects(spark, table_dir).select(*PARSED_COLUMNS).write.parquet(f"{root}/parsed")
    return spark.read.parquet(f"{root}/parsed")


def ingest_parsed(parsed: DataFrame, messages_path: str, quarantine_path: str,
                  topic: str = TOPIC) -> None:
    """Publish accepted records as Avro messages and quarantine the rest.

    ``parsed`` comes from :func:`parse_once` (or holds the same columns).
    """
    src.rejects(parsed).select(*src.QUARANTINE_COLUMNS).write.mode("append").parquet(quarantine_path)
    good = src.drop_malformed(parsed).select("record.*")
    log.write_messages(log.to_messages(log.encode_avro(good), topic), messages_path)


def ingest_feed_to_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed chunks to message log: frame, decode, validate, quarantine, publish.

    Writes the log and the quarantine to new folders under the shared
    checkpoint folder and returns the log as written.
    """
    root = new_folder(spark, "ingest")
    ingest_parsed(parse_once(spark, table_dir, root), f"{root}/messages", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/messages")


def feed_scoring_rows(records: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Accepted feed records as scoring rows, batched by arrival of their chunk."""
    return arrival_scoring_rows(records, "received_at", period_ms)


def feed_trend_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw feed to per-event decayed scores, batched by feed arrival time.

    Rejected objects go to a quarantine folder; the changelog (one row per
    event and batch) is written to a new folder under the shared checkpoint
    folder and returned from there.
    """
    root = new_folder(spark, "feed_scores")
    parsed = parse_once(spark, table_dir, root)
    src.rejects(parsed).select(*src.QUARANTINE_COLUMNS).write.parquet(f"{root}/quarantine")
    records = src.drop_malformed(parsed).select("received_at", "record.*")
    history = scoring.score_history(scoring.batch_summary(feed_scoring_rows(records)))
    history.write.parquet(f"{root}/changelog")
    return spark.read.parquet(f"{root}/changelog")
