"""How quality filters interact: what each removes in every order, and its fair share.

Filters run one after another, so what a filter removes depends on those before it. The states of
all orders form the lattice of filter subsets: an edge leads from a set of applied filters to the
same set with one more. Documents are reduced to counts per part and set of failed filters. Then,
for each part,

- every edge gets the documents that the added filter removes there;
- a forward pass counts the orders that reach each state, a backward pass those that leave it for
  the full set. Their product is the number of orders that use an edge. It weights the edge's
  removals, whose sum over all orders is the filter's Shapley value times the number of orders;
- the steps of each order are read from the same edges.

So no order is run on documents, and the work per document doesn't depend on the number of orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, small_batches
from .words import slices, text_of, words_of

FILTERS = "ABCDE"
FEW_WORDS = 50
DISTINCT_PERCENT = 65
CAPITALS_PERCENT = 5
_MARKUP = np.zeros(256, bool)
_MARKUP[list(b"#$%&*|")] = True
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def distinct_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of different words of each document.

    The document's number takes the top bits of a sort key and the word's hash the others.
    """
    docs = len(first) - 1
    bits = np.uint64(max(1, docs.bit_length()))
    owner = np.repeat(np.arange(docs, dtype=np.uint64), np.diff(first))
    keys = np.sort((owner << (np.uint64(64) - bits)) | (hashes >> bits))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=docs)


def text_failures(column: pa.Array) -> np.ndarray:
    """Failed filters of each text as a bit set: A few words, B repetitive words, C many
    capitals, D markup. A null text counts as empty."""
    text = text_of(column)
    held = lambda marked: np.diff(np.searchsorted(np.flatnonzero(marked), text.at))
    words = words_of(text)
    n, distinct = np.diff(words.first), distinct_words(words.hashes, words.first)
    chars = np.diff(text.at) - held((text.data & 0xC0) == 0x80)
    capitals = held((text.data >= 65) & (text.data <= 90))
    checks = [n < FEW_WORDS, 100 * distinct < DISTINCT_PERCENT * n, 100 * capitals > CAPITALS_PERCENT * chars, held(_MARKUP[text.data]) > 0]
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(checks))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole)):
        text = text_of(batch.column("text"))
        body = memoryview(np.ascontiguousarray(text.data))
        digests = [hashlib.sha256(body[a:b]).digest()[:16] for a, b in zip(text.at[:-1], text.at[1:])]
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(text_failures(batch.column("text")), pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "failed", "digest"])


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` of each document: its source and failed filters as a bit set.

    Filter E fails for a text that a document with a smaller id has too. Rows that share the
    smallest id of a text all pass it, and so do rows without an id.
    """
    small_batches(docs)
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), F.col("text").cast("string").alias("text"))
    rows = saved(texts.mapInArrow(_judge, "doc_id long, part string, failed int, digest binary"))
    # The owner of each text is looked up by text and id, so that copies are spread over tasks.
    owners = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    again = F.col("first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("failed").bitwiseOR(F.when(again, 1 << FILTERS.index("E")).otherwise(0))
    return rows.join(owners, ["digest", "doc_id"], "left").select("doc_id", "part", failed.alias("failed"))


def order_counts(n: int) -> tuple[list[int], list[int]]:
    """For every state of the lattice of ``n`` filters: the orders that reach it from no filter,
    and those that lead on from it to all filters."""
    reach, leave = [0] * (1 << n), [0] * (1 << n)
    reach[0] = leave[-1] = 1
    for state in range(1 << n):
        for f in range(n):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in reversed(range(1 << n)):
        for f in range(n):
            if not state >> f & 1:
                leave[state] += leave[state | 1 << f]
    return reach, leave


def audit_part(part: str, failed: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """All orders of one part, step by step.

    ``failed`` holds sets of failed filters, ``counts`` a row for each: documents, good ones and
    toxic ones.
    """
    n = len(filters)
    own = np.zeros((1 << n, 3), np.int64)
    np.add.at(own, failed, counts)
    passing = np.array([own[(np.arange(1 << n) & state) == 0].sum(0) for state in range(1 << n)])
    reach, leave = order_counts(n)
    fails = [int(own[np.arange(1 << n) >> f & 1 == 1, 0].sum()) for f in range(n)]
    edges = {(s, f): passing[s] - passing[s | 1 << f] for s in range(1 << n) for f in range(n) if not s >> f & 1}
    shapley = [sum(reach[s] * leave[s | 1 << f] * int(lost[0]) for (s, g), lost in edges.items() if g == f) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        name, state = "".join(filters[f] for f in order), 0
        for step, f in enumerate(order, 1):
            lost, good, toxic = map(int, edges[state, f])
            state |= 1 << f
            rows.append((part, name, step, int(passing[state, 0]), lost, fails[f] - lost, int(own[1 << f, 0]), good, toxic, shapley[f]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit(marked: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Audit all orders of ``filters`` for each part.

    ``marked`` has ``part``, ``failed`` (bit i: fails ``filters[i]``) and the booleans ``good`` and
    ``toxic``; null counts as false. One row per part, order and step. An empty table has no part.
    """
    tally = lambda c: F.count(F.when(F.col(c), 1)).alias(c)
    counts = marked.groupBy("part", "failed").agg(F.count("*").alias("docs"), tally("good"), tally("toxic"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:  # at most one row for every set of filters
        return audit_part(rows["part"].iloc[0], rows["failed"].to_numpy(), rows[["docs", "good", "toxic"]].to_numpy(), filters)

    return counts.groupBy("part").applyInPandas(run, STEPS)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the five text filters on all documents, by source.

    A document counts as good or toxic if any of its labels says so.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("doc_id is not null").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(judged(spark.read.parquet(f"{sf_dir}/documents.parquet")).join(labels, "doc_id", "left"))
