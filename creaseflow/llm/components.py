"""Connected components of a graph too large for one machine.

Edges shrink round by round: every node links its larger neighbours, then its
smaller ones, to the smallest node it knows, until only stars are left.  Each
round is two aggregations and joins written to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import cut


class Forest:
    """Union-find over hashable ids; the smallest id leads its set."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def find(self, x):
        path = []
        while (up := self.parent.get(x, x)) != x:
            path.append(x)
            x = up
        for p in path:
            self.parent[p] = x
        return x

    def join(self, a, b) -> bool:
        """Unite two sets; False if they were one already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of each batch as stars: no more rows than it has nodes."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            forest.join(a, b)
        nodes = list(forest.parent)
        yield pd.DataFrame({"a": nodes, "b": [forest.find(n) for n in nodes]}, dtype="int64")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller and equal) neighbours to the smallest node known to it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = both.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = least.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (two long columns).

    Repeated links and loops do no harm; links with a null end are ignored; an
    empty table gives an empty result.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = cut(links.mapInPandas(_contract, "a long, b long").where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = cut(_star(_star(edges, larger=True), larger=False).where("a > b"))
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
