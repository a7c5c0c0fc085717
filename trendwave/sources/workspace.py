"""Folders for outputs, stream checkpoints and lineage cuts.

Everything a job writes for its own use goes under the shared folder the
cluster names in ``spark.checkpoint.dir`` (set with
``SparkContext.setCheckpointDir``), never a machine-local temporary folder,
so executors on every node see it and it survives the loss of any one of
them.  Each call returns a new, unique sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint dir>/trendwave/<name>-<random>``."""
    return f"{shared_root(spark)}/trendwave/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def subfolder_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Sub-folders of ``path`` and when each was last changed, in epoch milliseconds (none
    if it does not exist yet).

    A metadata call on the driver through the cluster's file system client.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(p) if s.isDirectory()}


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``."""
    return list(subfolder_times(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has ended: it then holds the file ``_SUCCESS``."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
