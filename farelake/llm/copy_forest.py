"""Near copies by an LSH forest: sorted signature orders, whose neighbours are compared.

Every different set of word shingles gets a MinHash signature. Each tree of the forest orders all
sets by hashes of its own, so sets that agree in a long prefix stand side by side.

1. A set is compared with its next neighbours in every order, by sketches of their whole
   signatures. How many hashes neighbours share is not fixed: where many sets are alike, they agree
   to a great depth, elsewhere in one hash only. So there are no buckets that could grow too large.
2. Candidates form clusters. A small cluster is confirmed as a whole, on the full sets of shingles.
   In a crowd, some trees order the members again, now by all hashes in turn, and each window of
   those orders is confirmed. So the pairs of a large group are never enumerated.

Two sets with a similarity of ``percent`` or more become candidates if they agree in the first hash
of a tree and no ``NEAR`` others stand between them. With 0.85 and ``TREES`` trees, they miss each
other in all of them with a probability of 0.15 ** 16. In a crowd, the longest common prefix brings
the closest ones together, and a member needs only one of its links to belong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .near_copies import links, shingle_sets
from .storage import saved, small_batches
from .words import mix, slices

TREES = 16
DEPTH = 8  # hashes by which a tree orders
NEAR = 8  # neighbours that a set is compared with, after itself in each order
SLACK = 5.0  # standard deviations that a sketch may fall short by chance
WINDOW = 512  # sets that are confirmed together
CROWD_TREES = 8  # orders in which the windows of a larger cluster are confirmed
WINDOW_SHINGLES = 4_000_000  # fewer sets share a window if one of the cluster is very large
HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "doc_id long, tie long, n_shingles long, node long, prefixes array<long>, sketch array<long>"


def signatures(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes and sketches of sets; set i has ``tokens[first[i]:first[i + 1]]``, at least one.

    A tree's prefix is two numbers that hold 16 bits of each of its hashes. The sketch is two
    numbers with one bit of every hash.
    """
    least = np.empty((HASHES, len(first) - 1), np.uint64)
    for i, factor in enumerate(_FACTORS):
        least[i] = np.minimum.reduceat(tokens * factor, first[:-1])
    least = mix(least)
    parts = np.ascontiguousarray((least & np.uint64(0xFFFF)).astype(">u2").T)
    bits = np.packbits((least >> np.uint64(16) & np.uint64(1)).astype(bool).T, axis=1)
    return parts.view(">i8").astype(np.int64), np.ascontiguousarray(bits).view(np.int64)


def _sign(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            tokens, first, sets = shingle_sets(batch, shingle)
            size = np.diff(first)
            some = np.flatnonzero(size)
            out = np.zeros((len(batch), 2 * TREES + HASHES // 64), np.int64)
            if len(some):
                out[some] = np.hstack(signatures(tokens, np.append(first[some], len(tokens))))
            lists = lambda x: pa.array(list(x), pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), batch.column("tie"), pa.array(size), pa.array(sets), lists(out[:, : 2 * TREES]), lists(out[:, 2 * TREES :])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "tie", "n_shingles", "node", "prefixes", "sketch"])

    return run


def least_agreement(percent: int) -> int:
    """Bits of a sketch that two sets of this similarity have in common, by all odds."""
    share = (1 + percent / 100) / 2  # other hashes agree in every second bit
    return int(HASHES * share - SLACK * (HASHES * share * (1 - share)) ** 0.5)


def smallest_linked(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """The smallest of ``nodes`` that each one reaches by links between places ``src`` and ``dst``."""
    head = np.arange(len(nodes))
    while True:
        a, b = head[src], head[dst]
        if (a == b).all():
            break
        np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
        while (head != head[head]).any():
            head = head[head]
    least = nodes.copy()
    np.minimum.at(least, head, nodes)
    return least[head]


def _compare(percent: int):
    """Candidates among neighbours in sorted rows, as ``src, dst``; enough of them to connect all.

    All sets that are connected within a batch are linked with the smallest of them. A crowd has
    much the same smallest sets in every tree, so few of its links differ.
    """
    enough = least_agreement(percent)
    names = ("tree", "high", "node", "n_shingles", "one", "two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, len(names)), np.int64)
        for batch in batches:
            rows = np.vstack([rest, np.column_stack([batch.column(c).to_numpy() for c in names])])
            rest, found, chain = rows[-NEAR:], [np.zeros((2, 0), np.int64)], np.arange(len(rows))
            for step in range(1, min(NEAR, len(rows) - 1) + 1):
                a, b = rows[:-step], rows[step:]
                # Rows of one chain of direct neighbours are connected already.
                at = np.flatnonzero((a[:, 0] == b[:, 0]) & (a[:, 1] >> 48 == b[:, 1] >> 48) & (chain[:-step] != chain[step:]))
                a, b = a[at], b[at]
                agree = HASHES - np.bitwise_count((a[:, 4:] ^ b[:, 4:]).view(np.uint64)).sum(1, dtype=np.int64)
                alike = 100 * np.minimum(a[:, 3], b[:, 3]) >= percent * np.maximum(a[:, 3], b[:, 3])
                alike &= agree >= enough
                if step == 1:
                    broken = np.ones(len(rows) - 1, np.int64)
                    broken[at[alike]] = 0
                    chain = np.append(0, np.cumsum(broken))
                found.append(np.stack([at[alike], at[alike] + step]))
            node = rows[:, 2]
            least = smallest_linked(node, *np.hstack(found))
            linked = least != node
            yield pa.RecordBatch.from_arrays([pa.array(least[linked]), pa.array(node[linked])], names=["src", "dst"])

    return run


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``node`` that connect all sets which may be near copies, as ``src, dst``.

    Orders are cut into ranges. Neighbours on two sides of a cut meet in the other trees.
    """
    at = lambda offset: F.get("prefixes", 2 * F.col("tree") + offset)
    bits = lambda i: F.get("sketch", F.lit(i))
    rows = sets.withColumn("tree", F.explode(_trees(TREES)))
    rows = rows.select("tree", at(0).alias("high"), at(1).alias("low"), "node", "n_shingles", bits(0).alias("one"), bits(1).alias("two"))
    order = ["tree", "high", "low", "node"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare(percent), "src long, dst long")


def _trees(count: int) -> Column:
    """``count`` trees, evenly spread over the forest."""
    return F.array(*[F.lit(i * TREES // count).cast("long") for i in range(count)])


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Enough links of a square boolean matrix to connect what it connects."""
    open_, out = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        edge = np.array([root]) if open_[root] else np.zeros(0, np.int64)
        open_[root] = False
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(0) & open_)
            open_[edge] = False
            out += [(root, int(i)) for i in edge]
    return out


def _confirm(shingle: int, percent: int):
    """Links within windows of sorted rows, as ``src, dst``.

    A window has ``width`` sets of one cluster and tree, and half of them are in the next one too.
    """

    def compare(held: list) -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        held = sorted(held, key=lambda one: one[0])  # the smallest set gets the links
        tokens = [t for _, t in held]
        linked = links(np.array([len(t) for t in tokens], np.float32), tokens, percent)
        return [(held[i][0], held[j][0]) for i, j in spanning(linked)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None
        for batch in (piece for whole in batches for piece in slices(whole)):
            tokens, first, _ = shingle_sets(batch, shingle)
            groups, widths = zip(batch.column("tree").to_pylist(), batch.column("cluster").to_pylist()), batch.column("width").to_pylist()
            found = []
            for i, (own, width, node) in enumerate(zip(groups, widths, batch.column("node").to_pylist())):
                if own != group:
                    found += compare(held)
                    held, group = [], own
                elif len(held) >= width:
                    found += compare(held)
                    held = held[-(width // 2) :]
                held.append((node, tokens[first[i] : first[i + 1]].copy()))
            yield _pairs(found)
        yield _pairs(compare(held))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def confirmed(docs: DataFrame, sets: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the sets of each of ``clusters`` (``node, component``), as ``src, dst``."""
    members = saved(sets.join(clusters.withColumnRenamed("component", "cluster"), "node"))
    most = F.floor(WINDOW_SHINGLES / F.max("n_shingles"))
    width = F.greatest(F.lit(8), F.least(F.lit(WINDOW), most)).cast("int").alias("width")
    sizes = members.groupBy("cluster").agg(width, F.count("*").alias("members"))
    owners = members.join(sizes, "cluster").select("node", "cluster", "width", "members", "prefixes", F.col("owner.doc_id").alias("id"), F.col("owner.tie").alias("tie"))
    texts = saved(docs.join(owners, "tie").where(F.col("doc_id").eqNullSafe(F.col("id"))).drop("doc_id", "id", "tie"))
    crowd = F.col("members") > F.col("width")
    rows = texts.withColumn("tree", F.explode(F.when(crowd, _trees(CROWD_TREES)).otherwise(_trees(1))))
    # All hashes in turn, from the tree's own on. A small cluster has no such order and isn't cut.
    turned = F.concat(F.slice("prefixes", 2 * F.col("tree") + 1, 2 * TREES), F.slice("prefixes", F.lit(1), 2 * F.col("tree")))
    rows = rows.select("tree", "cluster", F.when(crowd, turned).alias("order"), F.when(crowd, F.col("node")).alias("cut"), "node", "width", "text")
    order = ["tree", "cluster", "order", "cut"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("order", "cut")
    return sorted_rows.mapInArrow(_confirm(shingle, percent), "src long, dst long")


def forest_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near copies: ``doc_id, n_shingles, component_id``.

    Words are runs without white space; A-Z are lower-cased. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document's own included. Documents without words have an
    empty set and link with nothing. Rows without an id take part and get the smallest id they
    reach, or null; rows that repeat an id are judged one by one. Other columns aren't read.
    """
    small_batches(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    signed = saved(docs.mapInArrow(_sign(shingle), _SIGNED))
    owner = F.min(F.struct("doc_id", "tie")).alias("owner")
    values = [F.first(c).alias(c) for c in ("n_shingles", "prefixes", "sketch")]
    sets = saved(signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"), owner, *values))

    clusters = components(candidates(sets, percent))
    found = components(confirmed(docs, sets, clusters, shingle, percent))
    grouped = sets.select("node", "least").join(found, "node", "left").withColumn("label", F.coalesce("component", "node"))
    ids = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    linked = grouped.join(ids, "label").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(linked, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose 5-word shingles agree by 85 % or more; the first of each is kept."""
    groups = forest_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
