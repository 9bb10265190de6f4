"""Connected components of a link table: joins and aggregates, and a step that shortens links beforehand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def stars(links: np.ndarray) -> np.ndarray:
    """Links (two rows of node ids) with the same components, each node tied to the smallest it reaches."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends, root = ends.reshape(2, -1), np.arange(len(nodes))
    while (root[ends[0]] != root[ends[1]]).any():
        pair = np.sort(root[ends], axis=0)
        np.minimum.at(root, pair[1], pair[0])
        while (root[root] != root).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return np.stack([nodes[tied], nodes[root[tied]]])


def _to_smallest(links: DataFrame, ends: DataFrame) -> DataFrame:
    """Hang every ``b`` of ``ends`` on the smallest neighbour that ``a`` has in ``links``.

    The minimum is aggregated before the shuffle and joined back, so a node with very
    many links is not gathered in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return ends.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")


def components(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` to ``(node, root)``: each linked node's smallest reachable node.

    Alternates two steps until nothing changes: each node hands its larger neighbours
    to its smallest one, then its smaller ones. Path lengths shrink geometrically, so
    the number of rounds grows with their logarithm. Every round is stored. Self-links
    and repeated links do no harm; nodes without links are not listed.
    """
    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    seen = state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, both.filter("b > a"))  # no more rows than links
        heads = large.groupBy("a").agg(F.min("b").alias("b"))
        small = large.join(heads.withColumnRenamed("b", "least"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        links = stored(small.unionByName(heads).distinct(), "links")
        before, seen = seen, state(links)
        if before == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
