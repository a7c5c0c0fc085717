"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir``.

    Filters and column selections applied later are pushed into the Parquet
    scan by Catalyst, nested fields included.
    """
    return spark.read.parquet(table_path(table_dir, name))


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds by bytes, unless the session already does.

    By the number of rows alone, a batch of wide rows takes as much memory as they do.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's default parallelism before CPU-heavy per-row
    work, such as codecs, when the table lies in fewer files than that.  Only file
    names are looked at; no job runs while the plan is built.  The workers get small batches."""
    use_small_batches(df.sparkSession)
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or len(df.inputFiles()) >= target:
        return df
    return df.repartition(target)
