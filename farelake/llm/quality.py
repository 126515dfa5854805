"""Quality classifier: averaged subword embeddings with a softmax output.

Every word, every run of 3 and of 5 bytes inside a word, and every immediate repetition of a
word is a feature, hashed into a fixed number of buckets. Each bucket has a learned vector. A
document is the mean of its features' vectors, and a softmax layer turns that mean into class
probabilities. Numpy fits both by stochastic gradient descent on a bounded sample.

For two classes only the difference of the two outputs matters, so scoring multiplies each
bucket's vector with the output layer once and then averages plain numbers over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import fitting_sample, held_out
from .storage import small_batches
from .words import Text, prefix_sums, range_hashes, slices, text_of, words_of

BITS = 17
DIMENSION = 8
EPOCHS = 6
RATE = 0.5
KEEP = 0.3
NGRAMS = (3, 5)
_SCATTER = np.uint64(0xD6E8FEB86659FD93)


class Model(NamedTuple):
    """What each bucket adds to the log odds of the good class, and the constant part."""

    weight: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind)) * _SCATTER >> np.uint64(64 - BITS)).astype(np.int32)


def features(text: Text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature in text order, with each document's first one."""
    sums = prefix_sums(text.data, lower=False)
    words = words_of(text, sums=sums)
    yield _bucket(words.hashes, 0), words.first
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    yield np.full(len(again), _bucket(np.zeros(1, np.uint64), 1)[0]), np.searchsorted(again, words.first)
    for n in NGRAMS:
        runs = np.maximum(words.end - words.start - n + 1, 0)
        ends = np.cumsum(runs)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - ends + runs, runs)
        yield _bucket(range_hashes(sums, at, at + n), n), np.searchsorted(at, text.at)


def _bags(texts: pd.Series) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares."""
    out = []
    for one in texts:
        found = np.concatenate([b for b, _ in features(text_of(pa.array([one], pa.string())))])
        buckets, counts = np.unique(found, return_counts=True)
        out.append((buckets, (counts / max(1, len(found))).astype(np.float32)))
    return out


def fit(sample: pd.DataFrame, seed: int = 7) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1). Without rows of both labels, every text gets the
    share of label 1 (one half if there are no rows)."""
    target = sample["label"].to_numpy(np.int64)
    if len(np.unique(target)) < 2:
        share = float(target.mean()) if len(target) else 0.5
        return Model(np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSION)).astype(np.float32)
    output, bias = np.zeros((DIMENSION, 2), np.float32), np.zeros(2, np.float32)
    bags = _bags(sample["text"])
    steps, step = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rate = RATE * (1 - step / steps)
            step += 1
            buckets, share = bags[i]
            mean = share @ vectors[buckets]
            score = mean @ output + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # Shares are tiny in long texts; their root keeps rare features moving.
            vectors[buckets] -= rate * np.sqrt(share)[:, None] * back
    lean = output[:, 1] - output[:, 0]
    return Model(vectors @ lean, float(bias[1] - bias[0]))


def score(model: Model, text: Text) -> np.ndarray:
    """Probability of the good class for each document; an empty one gets the constant part."""
    total, count = np.zeros(len(text.at) - 1), np.zeros(len(text.at) - 1)
    for buckets, first in features(text):
        sums = np.concatenate([[0.0], np.cumsum(model.weight[buckets], dtype=np.float64)])
        total += sums[first[1:]] - sums[first[:-1]]
        count += np.diff(first)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))


def add_scores(spark: SparkSession, docs: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """``docs`` with the score of every whole text; a null text counts as empty.

    A column of ``docs`` that has the new name already is replaced.
    """
    small_batches(docs)
    docs = docs.drop(column)
    shared = spark.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(shared.value, text_of(part.column("text"))) for part in slices(batch)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names, column],
            )

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and predict 1 from a score of ``KEEP`` on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(fitting_sample(docs, "quality", labels))
    scored = add_scores(spark, docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"),
    )
