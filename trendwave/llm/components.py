"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least id) of every end of ``edges`` (``a``, ``b``).

    Each round takes the least label around every node and then the label of that
    label, so long chains shrink by halves.  Rounds are cut off by checkpoints.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        around = (both.join(labels, both["a"] == labels["id"]).groupBy(F.col("b").alias("id")).agg(F.min("component").alias("near")))
        nearest = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        step = labels.select(F.col("id").alias("near"), F.col("component").alias("next"))
        moved = nearest.join(step, "near").select("id", "old", F.least("near", "next").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return labels
