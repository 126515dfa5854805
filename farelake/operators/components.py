"""Connected components of large graphs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node reachable from each node that has an edge: ``node, component``.

    ``edges`` has ``src`` and ``dst`` of one orderable type. Every round links all larger
    neighbours of a node to its least neighbour, then all smaller ones, until each component is a
    star. The number of rounds grows with the logarithm of the longest path, and no node's
    neighbours are gathered in one task. Each round is checkpointed, so a lost executor repeats
    one round at most.
    """
    stars, before = edges.select("src", "dst").where("src != dst").distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select("dst", "src")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        stars = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        # Every edge now leads from a node to a smaller one.
        stars = stars.where("near < node").distinct()
        least = stars.groupBy("node").agg(F.min("near").alias("least"))
        moved = stars.join(least, "node").select(F.col("near").alias("dst"), F.col("least").alias("src"))
        stars = moved.union(least.select(F.col("node").alias("dst"), F.col("least").alias("src")))
        stars = stars.where("src != dst").select("src", "dst").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select("src").distinct().select("src", F.col("src").alias("component"))
            return stars.select("dst", "src").union(roots).toDF("node", "component")
        before = now
