"""Connected components: of a batch's links in numpy, and of a table of links in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize


def local_components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``i[k]``-``j[k]`` connect it with."""
    label = np.arange(n)
    while len(i):
        np.minimum.at(label, np.maximum(label[i], label[j]), np.minimum(label[i], label[j]))  # joins two roots
        while (label != label[label]).any():
            label = label[label]
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``links`` (a, b); a component is its smallest node.

    Each round links every node's smaller neighbours with the smallest of them, and the node with
    that one's own smallest neighbour. Links to hot nodes are summed up before the shuffle, and
    joins on hot nodes can be split by Spark, as one side has one row per node. Nothing but counts
    comes to the driver.
    """
    fresh = lambda df: materialize(df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    links = fresh(links)
    while True:
        low = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        up = low.select(F.col("a").alias("low"), F.col("low").alias("lower"))
        parents = materialize(low.join(up, "low", "left"))
        if not parents.where("n > 1 or lower is not null").limit(1).count():
            return parents.select(F.col("a").alias("node"), F.col("low").alias("component")).union(
                parents.select(F.col("low"), F.col("low")).distinct())
        several = parents.where("n > 1").select("a", "low")
        across = links.join(several, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = fresh(parents.select("a", F.coalesce("lower", "low").alias("b")).union(across))
