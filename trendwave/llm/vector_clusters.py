"""Cluster integer vectors around centroids with an equal-average equal-variance search.

For vectors of ``d`` components with sum ``S`` and ``D = sqrt(d * sum of squares - S^2)``
(``d`` times their deviation), the squared distance of two of them is at least
``((S1 - S2)^2 + (D1 - D2)^2) / d``.  The centroids are sorted by their sums.  A vector
starts at its own sum and looks outward on both sides: once the first term alone exceeds
the best distance, no centroid further out can be nearer; where both terms exceed it, the
centroid is passed over.  Only the others are compared, in integers.

The centroids are the only state of a round.  Spark sums the vectors of each cluster
where they are read, and one row per cluster comes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder

CLUSTERS, ROUNDS = 16, 3
#: Components are multiplied by this and rounded down before clustering.
SCALE = 64
#: Components of this size and more would take distances out of 64 bits.
LIMIT = 1 << 27


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``d`` times the deviation of each vector's components."""
    squares = np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
    return np.sqrt(np.maximum(vectors.shape[1] * squares - sums.astype(np.float64) ** 2, 0))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller) and its squared distance."""
    by_sum = np.argsort(centroids.sum(axis=1), kind="stable")
    sorted_ = centroids[by_sum]
    sums, own = sorted_.sum(axis=1), vectors.sum(axis=1)
    spread, own_spread = _spread(sorted_, sums), _spread(vectors, own)
    number, best = np.full(len(vectors), len(centroids)), np.full(len(vectors), np.iinfo(np.int64).max)
    above = np.searchsorted(sums, own)
    below, going = above - 1, np.arange(len(vectors))
    # Sums beside the ends are infinitely far away.
    edged = np.concatenate([[-np.inf], sums, [np.inf]])
    while len(going):
        down, up = own[going] - edged[below[going] + 1], edged[above[going] + 1] - own[going]
        near = np.minimum(down, up)
        at = np.where(up <= down, above[going], below[going])
        # The bounds are in floating point, so they give way a little before they reject.
        worst = best[going].astype(np.float64) * vectors.shape[1] * (1 + 1e-9)
        open_ = near ** 2 <= worst
        open_ &= np.isfinite(near)
        going, at, near, worst, up, down = (x[open_] for x in (going, at, near, worst, up, down))
        above[going[up <= down]] += 1
        below[going[up > down]] -= 1
        tried = near ** 2 + (own_spread[going] - spread[at]) ** 2 * (1 - 1e-6) <= worst
        rows, at = going[tried], at[tried]
        apart = vectors[rows] - sorted_[at]
        distance, found = np.einsum("ij,ij->i", apart, apart), by_sum[at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], found[better]
    return number, best


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def whole_vectors(rows: DataFrame, size: int, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id`` and integer ``vector`` (``floor(scale * x)``) of the rows that can be clustered:
    vectors of ``size`` finite components, none null and none of ``LIMIT`` or more after scaling."""
    scaled = lambda x: x.cast("double") * F.lit(float(scale))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(scaled(x)) < F.lit(float(LIMIT)), F.lit(False)))
    return rows.where(usable).select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(scaled(x))).alias("vector"))


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of each of the ``vectors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest_centroids(_matrix(batch.column("vector")), centroids)
                yield pa.record_batch([batch.column("id"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each cluster's vectors, rounded down."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                number, _ = nearest_centroids(rows, centroids)
                count += np.bincount(number, minlength=len(centroids))
                np.add.at(total, number, rows)
        used = np.flatnonzero(count)
        yield pa.record_batch({"cluster": pa.array(used, pa.int32()), "n": pa.array(count[used]), "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(run, "cluster int, n long, total array<long>")
    sums = F.array(*(F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)))
    moved = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), sums.alias("total")).collect():  # one row per cluster
        moved[r.cluster] = [int(x) // r.n for x in r.total]
    return moved


def cluster(vectors: DataFrame, order: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assignments (as from :func:`assign`) and final centroids of ``vectors`` (``id`` and
    integer ``vector``, as from :func:`whole_vectors`).

    The centroids start as the vectors that come first by ``order``; fewer vectors than
    ``clusters`` make fewer centroids, and rows with a null ``order`` are no start.  A round
    assigns every vector to its nearest centroid and moves each centroid to the mean of
    its vectors, rounded down; one without vectors stays.  Repeated rows all count.  An empty table
    gives an empty result.
    """
    starts = vectors.where(order.isNotNull()).orderBy(order, "vector").limit(clusters).select("vector").collect()
    if not starts:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.zeros((0, 0), np.int64)
    centroids = np.array([r.vector for r in starts], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    return assign(vectors, centroids), centroids


def clustered_embeddings(spark: SparkSession, table_dir: str, seed: int = 1) -> DataFrame:
    """The cluster of each of the ``embeddings``, with its distance, the distances summed
    over its cluster and over all vectors, and a digest of the centroid."""
    folder = new_folder(spark, "vector-clusters")
    vectors = whole_vectors(read_table(spark, table_dir, "embeddings"), 64)
    found, centroids = cluster(vectors, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    found.write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row per cluster
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return assigned.select(F.col("id").alias("vec_id"), "cluster", "distance",
                           per_cluster([inertia.get(i, 0) for i in range(len(digest))], "long").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), per_cluster(digest, "string").alias("centroid_sha256"))
