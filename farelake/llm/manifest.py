"""Merkle manifest of a table: one root for all rows, and a proof for each.

Every row is a leaf. Leaves of a group, in order, are hashed in runs of ``RUN`` until one node is
left; the nodes of all groups, in order, are reduced in the same way to the root. A row's proof
consists of the other nodes of its run on every level; with them, anybody who has the row can
compute the root without the other rows.

A tree is cut into superblocks of ``RUN ** LEVELS`` neighbouring nodes.

1. On the way up, one task reduces a superblock to its top node. The tops are the leaves of the
   next tree, and so on until each group has one node.
2. On the way down, the nodes of a superblock are cogrouped with the nodes that its top needs
   outside of it. One function finishes the local reduction, joins inner and outer siblings to
   whole proofs and folds them.

A task holds one superblock and one path, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

RUN = 8
LEVELS = 4


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def group_name(value: Column) -> Column:
    """A text for a group that is never null and sorts nulls first."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(block: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a superblock on every level, from the given ones to its top.

    A group that fits into one superblock ends there with one node. In a larger one, each block is
    reduced by ``height`` levels, even if a short last block has one node before that.
    """
    levels = [block["node"].tolist()]
    whole = block["members"].iloc[0] > RUN**height
    while len(levels) <= height if whole else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def path_of(levels: list[list[str]], place: int) -> list[str]:
    """The siblings of the lowest level's node at ``place``: on each level those before it, joined,
    then those after it."""
    path = []
    for nodes in levels[:-1]:
        begin = place - place % RUN
        path += ["".join(nodes[begin:place]), "".join(nodes[place + 1 : begin + RUN])]
        place //= RUN
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a node and its path lead to."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left + node + right)
    return node


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 within ``grp`` in the given order, and ``members``, the group's size.

    Rows are cut into ranges, so that a group of any size is spread over tasks.
    """
    dealt = saved(rows.repartitionByRange("grp", *order).withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = dealt.groupBy("grp", "_range").agg(F.count("*").alias("_n"))
    counts = counts.select("grp", "_range", before.alias("_before"), F.sum("_n").over(group).alias("members"))
    own = F.row_number().over(Window.partitionBy("grp", "_range").orderBy(*order)) - 1
    placed = dealt.withColumn("_own", own).join(counts, ["grp", "_range"])
    return placed.withColumn("place", F.col("_own") + F.col("_before")).drop("_range", "_before", "_own")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN**height))


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of each superblock of ``grp, place, members, node``, as nodes of the next tree."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        top = block.iloc[:1].assign(node=reduced(block, height)[-1][0])
        return top.assign(place=top["block"], members=-(-top["members"] // RUN**height))[["grp", "place", "members", "node"]]

    dealt = _blocks(nodes.select("grp", "place", "members", "node"), height)
    return dealt.groupBy("grp", "block").applyInPandas(run, "grp string, place long, members long, node string")


def exchange(
    nodes: DataFrame, outer: DataFrame, height: int, finish: Callable[[pd.DataFrame, list, pd.Series], pd.DataFrame], schema: str
) -> DataFrame:
    """Cogroup the superblocks of ``nodes`` with what their tops need outside of them.

    ``outer`` has ``grp, place, path`` of each top, and more. ``finish`` gets a block in order, the
    whole path of each of its nodes, and the top's row of ``outer``.
    """

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = reduced(block, height)
        return finish(block, [path_of(levels, i) + list(above["path"]) for i in range(len(block))], above)

    held = outer.withColumnRenamed("place", "block").groupBy("grp", "block")
    return _blocks(nodes, height).groupBy("grp", "block").cogroup(held).applyInPandas(run, schema)


def outer_paths(nodes: DataFrame, height: int) -> DataFrame:
    """What lies outside the superblocks of ``nodes``: ``grp, place, path, top``.

    ``place`` numbers the superblocks of a group, ``path`` leads from a block's top to ``top``, the
    last node of the group.
    """
    trees = [saved(tops(nodes, height))]
    while trees[-1].where("members > 1").limit(1).count():
        trees.append(saved(tops(trees[-1], height)))
    paths = trees[-1].select("grp", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))

    def finish(block: pd.DataFrame, own: list, above: pd.Series) -> pd.DataFrame:
        return block[["grp", "place"]].assign(path=own, top=above["top"])

    for below in reversed(trees[:-1]):
        paths = saved(exchange(below, paths, height, finish, "grp string, place long, path array<string>, top string"))
    return paths


def prove(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Build the manifest of some rows and check what they hold now against it.

    ``rows`` has ``doc_id``, ``grp`` (text, not null), ``leaf``, the digest that the manifest
    records, and ``current``, the digest of the row now. Leaves of a group are in the order of
    ``doc_id``, nulls first; rows that repeat an id follow by digest. Groups are in the order of
    their UTF-8 bytes. Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``: ``folded_root`` is the root that ``current`` leads to with the recorded siblings.
    No rows give no rows; other columns aren't read. The result doesn't depend on ``height``, the
    levels of a superblock; only the work does.
    """
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "grp", F.col("leaf").alias("node"), "current")
    leaves = saved(ranked(saved(rows), ["doc_id", "node", "current"]))
    inner = outer_paths(leaves, height)
    ends = inner.where("place = 0").select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("top").alias("node"))
    ends = saved(ranked(ends, ["name"]))

    def join_root(block: pd.DataFrame, paths: list, above: pd.Series) -> pd.DataFrame:
        return block[["name"]].assign(rest=paths, root=above["top"])

    above = exchange(ends, outer_paths(ends, height), height, join_root, "name string, rest array<string>, root string")
    outer = inner.join(above, F.col("grp") == F.col("name")).select("grp", "place", F.concat("path", "rest").alias("path"), "top", "root")

    def finish(block: pd.DataFrame, paths: list, above: pd.Series) -> pd.DataFrame:
        folded = [fold(node, path) for node, path in zip(block["current"], paths)]
        out = pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"), "leaf": block["node"], "subroot": above["top"], "root": above["root"]})
        out = out.assign(proof_sha256=[digest("".join(path)) for path in paths], folded_root=folded)
        return out.assign(verified=out["folded_root"] == out["root"])

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return exchange(leaves, outer, height, finish, schema)
