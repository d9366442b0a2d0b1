"""Connected components, within one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


class Forest:
    """Union-find over ``0 .. n-1`` that joins whole arrays of links at once."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Every node that has a parent, with its root."""
        nodes = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return nodes, self.roots(nodes)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of each linked node.

    ``links`` has two long columns, the ends of undirected links; repeated links
    and links of a node to itself do no harm, and a link with a null end counts
    for nothing.  Nodes without links are not returned.

    Each pass connects larger neighbours to the smallest one known, first around
    every node and then among the smaller neighbours, until only stars around
    the smallest nodes remain: a few passes even for long chains.  Minima and
    joins do the work, so a node with very many links is never one task's group.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = materialize(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                        .distinct(), "links")
    seen = None
    while True:
        found = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        if found == seen or not found[0]:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        seen = found
        ends = pairs.select(F.explode(F.array(F.struct(F.col("hi").alias("lo"), F.col("lo").alias("near")),
                                              F.struct("lo", F.col("hi").alias("near")))).alias("e")).select("e.*")
        least = ends.groupBy("lo").agg(F.least(F.col("lo"), F.min("near")).alias("least"))
        large = pairs.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(lowest, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e")).select("e.*")
        pairs = materialize(small.where("hi != lo").distinct(), "links")
