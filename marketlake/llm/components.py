"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around each node.

    With ``larger`` every node moves its larger neighbours, else itself and its
    smaller ones. Both keep components as they are and shorten every path.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(turned) if larger else turned.union(edges.where("false"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
    if larger:
        moved = around.where("b > a").join(least, "a").select(F.col("b"), F.col("top").alias("a"))
        return moved.select("a", "b").where("a <> b").distinct()
    moved = around.join(least, "a")
    return (moved.select(F.col("top").alias("a"), "b").union(least.select(F.col("top").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all linked nodes.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links do
    not matter. Every round is written to shared storage. Links are kept as
    (smaller, larger); the work ends once each larger node hangs on one
    smallest node, after a number of rounds that grows with the logarithm of
    the longest path.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        total = edges.agg(F.count(F.lit(1)), F.countDistinct("b")).first()
        tops = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
        if total[0] == total[1] and tops.isEmpty():
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
