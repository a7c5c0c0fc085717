"""Feed ingestion as a stream: landed chunks or capture files in, message log and quarantine out.

Each micro-batch is framed, decoded and validated with the same operators as the batch
job; accepted records are Avro-encoded and published to the message log with a random
key, rejected objects go to the quarantine.  The outputs of a micro-batch go to their own
``batch_id=<id>`` folders, overwritten if it is run again after a failure, and it is
committed to the checkpoint only after all writes finish.  So a restarted job neither
skips an object nor writes one twice.  To a broker, a repeated micro-batch sends exact
copies (see :func:`trendwave.sources.messages.publish_batch`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendwave.defaults import TOPIC
from trendwave.sources import captures
from trendwave.sources import feed as src
from trendwave.sources import messages as log
from trendwave.sources.feed import QUARANTINE_COLUMNS
from trendwave.sources.sinks import batch_folder, foreach_batch
from trendwave.sources.workspace import new_folder, remove_own_folder


def write_ingested(objects: DataFrame, batch_id: int, messages_path: str, quarantine_path: str, topic: str = TOPIC,
                   fmt: str = "parquet", quarantine: list[str] = QUARANTINE_COLUMNS, created: str | None = "received_at",
                   keep: tuple[str, ...] = (), **options) -> None:
    """Ingest one static set of framed objects as micro-batch ``batch_id``."""
    # Framing and parsing run once; both outputs read the persisted result.
    parsed = src.parse_feed_objects(objects).select(*quarantine, "ok", "record").persist()
    try:
        src.rejects(parsed).select(*quarantine).write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        carried = (*([created] if created else []), *keep)
        encoded = log.encode_avro(src.drop_malformed(parsed).select("record.*", *carried), keep=carried)
        log.publish_batch(log.to_messages(encoded, topic, carried), batch_id, messages_path, fmt, created, keep, **options)
    finally:
        parsed.unpersist()


def ingest_stream(chunks: DataFrame, messages_path: str, quarantine_path: str, checkpoint: str,
                  topic: str = TOPIC, trigger: dict | None = None, fmt: str = "parquet", **options) -> StreamingQuery:
    """Start ingesting a stream of feed chunks (columns of ``feed_chunks``).

    ``fmt`` and ``options`` are those of the message log; for a broker, ``messages_path``
    holds what is sent.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        write_ingested(src.split_json_objects(batch), batch_id, messages_path, quarantine_path, topic, fmt, **options)

    return foreach_batch(chunks, run, checkpoint, trigger)


def ingest_captures(parts: DataFrame, messages_path: str, quarantine_path: str, checkpoint: str, topic: str = TOPIC,
                    trigger: dict | None = None, fmt: str = "parquet", piece_bytes: int = captures.PIECE_BYTES, **options) -> StreamingQuery:
    """Start ingesting capture files, read by :func:`trendwave.sources.captures.read_captures`.

    A micro-batch holds whole files.  Messages in files and rejected objects carry ``file_name``
    and ``start``, the position of the object in its file.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        folder = new_folder(batch.sparkSession, "captures")
        objects = captures.frame_captures(captures.store_pieces(batch, folder, piece_bytes))
        write_ingested(objects, batch_id, messages_path, quarantine_path, topic, fmt,
                       ["file_name", "start", "text", "complete", "reason"], None, ("file_name", "start"), **options)
        remove_own_folder(batch.sparkSession, folder)

    return foreach_batch(parts, run, checkpoint, trigger)
