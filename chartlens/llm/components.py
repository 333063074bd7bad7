"""Connected components of links, found inside tasks and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.session import cut_lineage


class Forest:
    """Joins numbers 0 to n - 1 into groups as links arrive."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.root, a, b)
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b), itself included.

    Alternates between hanging larger neighbours and smaller neighbours under
    the smallest one, which needs few rounds for any shape. Each round's links
    go to the shared checkpoint folder. Links that are null or join a node with
    itself count for nothing.
    """
    links = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        new = cut_lineage(small.union(lows).toDF("a", "b").distinct())
        if _same(new, links):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = new


def _same(new: DataFrame, old: DataFrame) -> bool:
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return new.agg(*digest).first() == old.agg(*digest).first()
