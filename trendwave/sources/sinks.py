"""Stream sinks: score changelogs, consoles and idempotent per-batch tables.

Every streaming writer here takes an explicit checkpoint folder, so a query
that is stopped and started again resumes from its saved offsets and state
instead of starting over in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# The analyzer cuts a micro-batch every ten seconds of wall-clock time.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def write_stream(df: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
                 trigger: dict | None = None, output_mode: str = "append",
                 name: str | None = None, **options) -> StreamingQuery:
    """Start a streaming write of ``df``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to drain what is there and stop); the default
    is a processing-time trigger every ten seconds.  File sinks commit each
    micro-batch exactly once through their metadata log.
    """
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
                .option("checkpointLocation", checkpoint).options(**options)
                .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    if path is not None:
        writer = writer.option("path", path)
    return writer.start()


def write_scores(scores: DataFrame, checkpoint: str, fmt: str = "console", path: str | None = None,
                 trigger: dict | None = None, **options) -> StreamingQuery:
    """Write a score changelog in append mode: untruncated to the console by
    default, or to a table for checks and downstream jobs."""
    if fmt == "console":
        options.setdefault("truncate", "false")
    return write_stream(scores, path, checkpoint, fmt, trigger, "append", **options)


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Start a stream whose every micro-batch is handed to ``fn(batch_df, batch_id)``.

    ``fn`` must be idempotent per ``batch_id``: after a failure the last
    micro-batch is run again with the same id.
    """
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output: ``<root>/batch_id=<id>``.

    Writing it with ``mode("overwrite")`` replaces a partial or earlier
    attempt of the same micro-batch, which makes the write idempotent; a
    reader of ``root`` sees the union of all batches.
    """
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` or ``once`` trigger,
    re-raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
