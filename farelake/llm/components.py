"""Connected components of large graphs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved


def _hung(links: DataFrame) -> DataFrame:
    """Hang every node, with all its smaller neighbours, under the smallest of them.

    In ``links``, ``src`` is less than ``dst``. Many links of one crowd become equal and are kept once.
    """
    links = links.withColumn("least", F.min("src").over(Window.partitionBy("dst")))
    moved = F.when(F.col("src") == F.col("least"), F.col("dst")).otherwise(F.col("src"))
    return links.select(F.col("least").alias("src"), moved.alias("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``.

    ``edges`` has two long columns, ``src`` and ``dst``. First, all smaller neighbours of a node
    are hung under its smallest one. Every round does so with all larger neighbours, then with the
    smaller ones again, until each component is a star. The number of rounds grows with the
    logarithm of the longest path. A round is checkpointed, so that a lost executor repeats one
    round at most.
    """
    ends = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    stars = saved(_hung(ends))
    while True:
        # From here on src < dst. A node's least neighbour counts the node itself if it has larger ones.
        near = stars.select("src", F.explode(F.array("src", "dst")).alias("node"))
        least = near.groupBy("node").agg(F.min("src").alias("component"), F.max("src").alias("other"))
        # In a star, the centre only has itself and all others only have the centre.
        if least.where("component != other").isEmpty():
            return least.select("node", "component")
        stars = saved(_hung(stars.join(least, F.col("src") == F.col("node")).select(F.col("component").alias("src"), "dst")))
