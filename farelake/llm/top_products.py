"""Exact search for the largest inner products, in buckets of similar vector lengths.

Vectors are sorted by length and cut into buckets. A query first meets the bucket of the
longest vectors; its k-th best product there is a lower bound for its result. For every other
bucket, that bound over the query's length and the bucket's greatest length gives a local
cosine threshold:

* above 1, no vector of the bucket can be in the result, and the bucket is skipped;
* if it is high, vectors are first tested by the query's largest coordinate, which alone bounds
  the cosine;
* if it is low, only vectors that are too short are left out.

What remains is verified by its product. Queries travel in blocks, and a task returns only what
reaches the query's bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved

BUCKET = 4096
QUERIES = 512
STEEP = 0.7  # local cosine threshold from which coordinates are tested first
_BLOCK = "nth long, ids binary, vectors binary"


def _blocks(size: int, width: int):
    """Gather rows into blocks of ``size``, padded with zeros to ``width`` components."""

    def pack(ids: list[int], vectors: list[np.ndarray], nth: int) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), width))
        for row, v in zip(matrix, vectors):
            row[: len(v)] = v
        columns = [pa.array([nth]), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["nth", "ids", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, nth = [], [], 0
        for batch in batches:
            column = batch.column("vector")
            values, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                ids.append(vec_id)
                vectors.append(values[at[i] : at[i + 1]])
                if len(ids) == size:
                    yield pack(ids, vectors, nth)
                    ids, vectors, nth = [], [], nth + 1
        if ids:
            yield pack(ids, vectors, nth)

    return run


def candidates(query: np.ndarray, length: float, unit: np.ndarray, lengths: np.ndarray, bound: float) -> np.ndarray | slice:
    """Vectors of a bucket, sorted from the longest, whose product with a query may reach ``bound``."""
    if bound <= 0 or not len(lengths):
        return slice(None)
    if not length or not lengths[0] or bound > length * lengths[0] * (1 + 1e-9):
        return slice(0)
    enough = int(np.searchsorted(-lengths, -bound / length * (1 - 1e-9), "right"))
    if bound / (length * lengths[0]) < STEEP:
        return slice(enough)
    focus = int(np.abs(query).argmax())
    q, v = query[focus] / length, unit[:enough, focus]
    most = q * v + np.sqrt(max(0.0, 1 - q * q)) * np.sqrt(np.maximum(0, 1 - v * v))
    return np.flatnonzero(most * lengths[:enough] * length >= bound - 1e-6 * length * lengths[0])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["q_vectors"]).reshape(len(q_ids), -1)
                bounds = np.frombuffer(row["bounds"]) if row["bounds"] else np.full(len(q_ids), -np.inf)
                lengths = np.sqrt((vectors**2).sum(1))
                order = np.argsort(-lengths, kind="stable")
                ids, vectors, lengths = ids[order], vectors[order], lengths[order]
                unit = vectors / np.maximum(lengths, 1e-300)[:, None]
                q_lengths = np.sqrt((queries**2).sum(1))
                picks = [candidates(*x, unit, lengths, b) for *x, b in zip(queries, q_lengths, bounds)]
                # Where whole runs of a bucket remain, one matrix product verifies all queries.
                most = max((p.stop or len(ids) if p.stop != 0 else 0 for p in picks if isinstance(p, slice)), default=0)
                products = queries @ vectors[:most].T if most else None
                out = []
                for i, (q_id, pick, bound) in enumerate(zip(q_ids, picks, bounds)):
                    score = products[i, pick] if isinstance(pick, slice) and most else vectors[pick] @ queries[i]
                    own = ids[pick]
                    good = (score >= bound) & (own != q_id)
                    if good.sum() > k:
                        good &= score >= np.partition(score[good], -k)[-k]
                    own, score = own[good], score[good]
                    best = np.lexsort((own, -score))[:k]
                    if len(best):
                        out.append((q_id, own[best], score[best].astype(np.int64)))
                size = [len(o[1]) for o in out]
                flat = lambda j: np.concatenate([np.zeros(0, np.int64), *(o[j] for o in out)])
                columns = [np.repeat(np.array([o[0] for o in out], np.int64), size), flat(1), flat(2)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles); ``is_query`` is a
    condition on them. Returns ``query_id, rank, vec_id, score``, ties by the smaller ``vec_id``.
    Rows that share the query's id aren't its candidates; of other repeated ids each row counts.
    Null vectors, ones holding null, NaN or infinity, and rows without an id take no part; short
    vectors are padded with zeros. Products are exact below 2**53.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad)
    width, rows = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    width, buckets = width or 0, 1 + rows // BUCKET
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    task = F.spark_partition_id().cast("long") * (1 << 32)
    sorted_ = vectors.withColumn("length", length).repartitionByRange(buckets, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
    packed = saved(sorted_.select("vec_id", "vector").mapInArrow(_blocks(BUCKET, width), _BLOCK).withColumn("nth", F.col("nth") + task))
    asked = vectors.where(is_query).repartition(1 + rows // (20 * QUERIES), "vec_id")
    asked = asked.mapInArrow(_blocks(QUERIES, width), _BLOCK)
    asked = saved(asked.select((F.col("nth") + task).alias("block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    names = [r[0] for r in packed.select("nth").orderBy("nth").collect()]  # a number for each bucket
    found = "query_id long, vec_id long, score long"

    def meet(queries: DataFrame, some: list[int]) -> DataFrame:
        """Every block of queries with every bucket in ``some``."""
        to = F.explode(F.array(*[F.lit(n) for n in some]).cast("array<long>"))
        pairs = queries.withColumn("nth", to).join(packed, "nth").repartition(max(1, len(some)), "nth", "block")
        return pairs.select("ids", "vectors", "q_ids", "q_vectors", "bounds").mapInArrow(_search(k), found)

    first = saved(meet(asked.withColumn("bounds", F.lit(None).cast("binary")), names[:1]))
    least = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column("block").to_pylist(), batch.column("q_ids").to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(ids)), pa.array(range(len(ids)), pa.int64()), pa.array(ids)], names=["block", "at", "query_id"])

    def bounds(table: pa.Table) -> pa.Table:
        value = table.sort_by("at").column("least").to_numpy().astype(float)
        return pa.table({"block": table.column("block")[:1], "bounds": pa.array([np.nan_to_num(value, nan=-np.inf).tobytes()], pa.binary())})

    known = asked.mapInArrow(unpack, "block long, at long, query_id long").join(least, "query_id", "left")
    known = known.select("block", "at", "least").groupBy("block").applyInArrow(bounds, "block long, bounds binary")
    every = first.unionByName(meet(asked.join(known, "block"), names[1:]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest products of every twentieth embedding, in steps of 1/64."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    scaled = F.transform("embedding", lambda x: 64 * x.cast("double"))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x))
    return top_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
