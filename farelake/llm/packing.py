"""Conflict-constrained best-fit packing of documents into sequences of fixed length.

Pieces are placed from the largest down. Bins are ordered by the space left in them, and each
carries a bitmap of its sources and one of its duplicate clusters. The search starts at the
tightest bin that has room and moves on to the next until one shares neither source nor
cluster with the piece; without such a bin, a new one is opened. So no sequence holds two
documents of one source, or two copies of one text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .copy_forest import forest_copies
from .mixing import word_count
from .storage import saved

CAPACITY = 1024
SHARD_ROWS = 10_000


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece, given from the largest down; no piece exceeds ``capacity``."""
    seen: tuple[dict, dict] = ({}, {})
    bit = lambda known, value: 0 if value is None else 1 << known.setdefault(value, len(known))
    # Bins by space left, then by their sources; a bin is (cluster bitmap, number).
    left: list[dict[int, list[tuple[int, int]]]] = [defaultdict(list) for _ in range(capacity + 1)]
    out, bins = [], 0
    for size, source, cluster in zip(sizes, sources, clusters):
        own_source, own_cluster = bit(seen[0], source), bit(seen[1], cluster)
        found = None
        for room in range(size, capacity + 1):
            for held, some in left[room].items():
                if held & own_source:
                    continue
                k = next((k for k in range(len(some) - 1, -1, -1) if not some[k][0] & own_cluster), None)
                if k is not None:
                    found = (room, held, *some.pop(k))
                    if not some:
                        del left[room][held]
                    break
            if found:
                break
        if not found:
            found = (capacity, 0, 0, bins)
            bins += 1
        room, held, known, number = found
        left[room - size][held | own_source].append((known | own_cluster, number))
        out.append(number)
    return out


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``doc_id, source, cluster, size`` into bins of ``capacity``.

    Longer documents are cut: full pieces get bins of their own, the rest is packed. Returns
    ``doc_id, piece, start, size, bin`` with ``bin`` as text; documents without words (or of
    null size) aren't packed. A null source or cluster conflicts with nothing.

    Pieces are dealt by a hash into shards of about ``SHARD_ROWS``, each packed by one task, so
    a source or cluster of any size is spread evenly.
    """
    size, start = F.col("size"), F.col("piece") * capacity
    pieces = saved(
        docs.select("doc_id", "source", "cluster", F.col("size").cast("long").alias("size"))
        .where(size > 0)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / capacity))))
        .select("doc_id", "source", "cluster", "piece", start.alias("start"), F.least(F.lit(capacity), size - start).alias("size"))
    )
    full = pieces.where(size == capacity).withColumn("bin", F.concat_ws("-", F.lit("full"), "doc_id", "piece", F.monotonically_increasing_id()))
    rest = pieces.where(size < capacity)
    shards = 1 + rest.count() // SHARD_ROWS
    schema = "doc_id long, piece long, start long, size long, bin string"

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        plain = shard[["source", "cluster"]].astype(object).where(shard[["source", "cluster"]].notna(), None)
        bins = best_fit(shard["size"].tolist(), plain["source"].tolist(), plain["cluster"].tolist(), capacity)
        return shard.assign(bin=[f"{shard['shard'].iloc[0]}-{b}" for b in bins])[["doc_id", "piece", "start", "size", "bin"]]

    dealt = rest.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    columns = ["doc_id", "piece", "start", "size", "bin"]
    return dealt.groupBy("shard").applyInPandas(run, schema).select(columns).unionByName(full.select(columns))


def text_cluster(text: F.Column) -> F.Column:
    """One number for texts that differ only in case, marks and spacing."""
    return F.xxhash64(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def copy_clusters(docs: DataFrame) -> DataFrame:
    """``doc_id, source, cluster, size`` of documents, for ``pack``.

    Copies share a cluster: texts of one ``text_cluster``, near copies (80 % of their 5-word
    shingles), and whatever a chain of both connects. Rows that repeat an id share one as well; rows
    without an id are only compared by ``text_cluster``.
    """
    text = F.col("text")
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", text_cluster(text).alias("own"), word_count(text).alias("size")))
    near = forest_copies(docs, shingle=5, percent=80).select(F.col("component_id").alias("src"), F.col("doc_id").alias("dst"))
    first = sized.groupBy("own").agg(F.min("doc_id").alias("src"), F.count("*").alias("n")).where("n > 1")
    same = sized.join(first, "own").select("src", F.col("doc_id").alias("dst"))
    joined = components(near.unionByName(same)).withColumnRenamed("node", "doc_id")
    cluster = F.coalesce("component", "doc_id", "own").alias("cluster")
    return sized.join(joined, "doc_id", "left").select("doc_id", "source", cluster, "size")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, measured in words, into sequences."""
    return pack(copy_clusters(spark.read.parquet(f"{sf_dir}/documents.parquet")))
