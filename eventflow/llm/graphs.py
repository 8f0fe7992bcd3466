"""Connected components of graphs whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tables import stored


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]`` for every i.

    ``root[x]`` is the smallest member of x's group, before and after.
    """
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root = above


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one parent, and no parent has a parent."""
    twice = edges.groupBy("node").agg(F.min("parent").alias("p"), F.max("parent").alias("q")).where("p < q")
    above = edges.join(edges.select(F.col("node").alias("parent")), "parent", "left_semi")
    return twice.select("node").unionByName(above.select("node")).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, parent) for every node that an edge links to a smaller one; parent is its component's smallest node.

    ``edges`` has the columns ``node`` and ``parent`` with ``parent < node``.
    Each round hangs the larger neighbours of a node, then its smaller ones,
    below the smallest neighbour.  The edges never grow in number, and
    the rounds follow the logarithm of the longest chain.  A node with very many
    neighbours is a hot join key only, which adaptive execution splits.
    """
    edges = stored(edges.distinct(), "edges")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()
        larger = stored(larger, "edges")
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = larger.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "parent")).distinct(), "edges")
    return edges
