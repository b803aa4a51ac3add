"""Connected components of a graph given as a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage


def _linked_to_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Connect the neighbours ``b`` of each node ``a`` to the smallest node among them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    joined = links.join(smallest, "a")
    if keep_larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        smallest.where("a <> m").select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; null ends and self-links are
    ignored. Returns one row (``node``, ``component``) per node that has a link;
    the component's smallest node has a row too.

    Alternates the large-star and small-star steps: each makes every node point
    to a smaller neighbour until only stars remain, which takes a number of
    rounds that grows with the logarithm of the graph's diameter. Minima are
    aggregated before the shuffle, so a node with very many links is no hot key.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both, keep_larger_only=True).distinct()
        edges = cut_lineage(_linked_to_smallest(large, keep_larger_only=False).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
