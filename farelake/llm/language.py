"""Language identification by a bidirectional gated recurrent network over bytes.

One recurrent layer reads the bytes of a text forwards, one backwards. At every position a
softmax over both states labels the byte with a language, and a document's probabilities are
the mean over its positions. Numpy trains the network by backpropagation through time on short
pieces of a bounded sample.

Whole texts are scored: they are cut into pieces of ``PIECE`` bytes that all run side by side,
one matrix product per step, and each piece is warmed up on the bytes next to it.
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
from .words import Text, slices, text_of

HIDDEN = 8
PIECE = 192
TOGETHER = 2048
FIT_LENGTH = 48
WARM_UP = 8
FIT_PIECES = 24_000
BATCH = 192
EPOCHS = 5
RATE = 0.01
UNKNOWN = "und"

OUTSIDE = np.uint8(0)  # stands for what lies beyond a document; its update gate is shut

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # capitals say nothing about the language


class Network(NamedTuple):
    """Languages, and per direction: input table, recurrent matrix; then the output layer.

    The three blocks of each table's columns are the update gate, the reset gate and the
    candidate state.
    """

    languages: list[str]
    tables: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(drive: np.ndarray, state: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    h = state.shape[1]
    gates = _sigmoid(drive[:, : 2 * h] + state @ matrix[:, : 2 * h])
    update, reset = gates[:, :h], gates[:, h:]
    fresh = np.tanh(drive[:, 2 * h :] + (reset * state) @ matrix[:, 2 * h :])
    return state + update * (fresh - state), update, reset, fresh


def _states(network: Network, columns: np.ndarray, way: int) -> np.ndarray:
    """The state after each position, read forwards (0) or backwards (1).

    ``columns`` is (steps, pieces); the result is (steps, pieces, hidden). The same sums as
    ``_step``, written into arrays that are used again in every step.
    """
    h, (steps, n) = HIDDEN, columns.shape
    table, matrix = network.tables[way], network.recurrent[way]
    gate_table, gate_matrix = 0.5 * table[:, : 2 * h], 0.5 * matrix[:, : 2 * h]
    fresh_table, fresh_matrix = table[:, 2 * h :].copy(), matrix[:, 2 * h :].copy()
    state = np.zeros((n, h), np.float32)
    out = np.empty((steps, n, h), np.float32)
    gates, drive, product = (np.empty((n, 2 * h), np.float32) for _ in range(3))
    fresh, mixed, update = (np.empty((n, h), np.float32) for _ in range(3))
    for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
        np.take(gate_table, columns[t], 0, out=drive, mode="clip")
        np.matmul(state, gate_matrix, out=product)
        np.add(drive, product, out=gates)
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update[:] = gates[:, :h]
        np.multiply(gates[:, h:], state, out=mixed)
        np.take(fresh_table, columns[t], 0, out=fresh, mode="clip")
        fresh += mixed @ fresh_matrix
        np.tanh(fresh, out=fresh)
        fresh -= state
        fresh *= update
        state = np.add(state, fresh, out=out[t])
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _gradients(network: Network, pieces: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time; every position of a piece has the piece's language."""
    n, steps = pieces.shape
    h, matrices = HIDDEN, network.recurrent
    both = np.concatenate([_states(network, np.ascontiguousarray(pieces.T), way) for way in (0, 1)], 2)
    error = _softmax(both @ network.output + network.bias)
    error[:, np.arange(n), target] -= 1
    error /= n * steps
    back = error @ network.output.T
    flat = error.reshape(-1, error.shape[2])
    tables, recurrent = [], []
    for way in (0, 1):
        table, matrix = np.zeros_like(network.tables[way]), np.zeros_like(matrices[way])
        carry = np.zeros((n, h), np.float32)
        for t in range(steps - 1, -1, -1) if way == 0 else range(steps):
            before = t - 1 if way == 0 else t + 1
            old = both[before][:, way * h : way * h + h] if 0 <= before < steps else np.zeros((n, h), np.float32)
            _, update, reset, fresh = _step(network.tables[way][pieces[:, t]], old, matrices[way])
            carry = carry + back[t][:, way * h : way * h + h]
            d_fresh = carry * update * (1 - fresh**2)
            d_update = carry * (fresh - old) * update * (1 - update)
            d_mixed = d_fresh @ matrices[way][:, 2 * h :].T
            d_reset = d_mixed * old * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], 1)
            np.add.at(table, pieces[:, t], np.concatenate([d_gates, d_fresh], 1))
            matrix[:, : 2 * h] += old.T @ d_gates
            matrix[:, 2 * h :] += (reset * old).T @ d_fresh
            carry = carry * (1 - update) + d_mixed * reset + d_gates @ matrices[way][:, : 2 * h].T
        tables.append(table)
        recurrent.append(matrix)
    return [*tables, *recurrent, both.reshape(-1, 2 * h).T @ flat, flat.sum(0)]


def _bytes(text: str) -> np.ndarray:
    return _FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def fit(sample: pd.DataFrame, seed: int = 7, pieces: int = FIT_PIECES) -> Network:
    """Fit on ``text`` and ``label`` (a language). With one language, it is always predicted."""
    languages = sorted(set(sample["label"])) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    scale = 0.3
    new = lambda *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
    network = Network(languages, [new(256, 3 * HIDDEN) for _ in "fb"], [new(HIDDEN, 3 * HIDDEN) for _ in "fb"], new(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    cut, target, length = [], [], FIT_LENGTH
    texts = {k: [b for t in part if len(b := _bytes(t)) >= length] for k, part in sample.groupby("label")["text"]}
    for k, language in enumerate(languages):  # as many pieces of each language
        for _ in range(pieces // len(languages) if texts.get(language) else 0):
            text = texts[language][rng.integers(len(texts[language]))]
            at = rng.integers(len(text) - length + 1)
            cut.append(text[at : at + length])
            target.append(k)
    if len(set(target)) < 2:
        return network
    cut, target = np.array(cut), np.array(target)
    weights = [*network.tables, *network.recurrent, network.output, network.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, step = EPOCHS * (len(cut) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(cut))
        for i in range(0, len(cut) - BATCH + 1, BATCH):
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for w, g, m, s in zip(weights, _gradients(network, cut[order[i : i + BATCH]], target[order[i : i + BATCH]]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    for table in network.tables:
        table[OUTSIDE, :HIDDEN] = -100
    return network


def probabilities(network: Network, text: Text) -> np.ndarray:
    """Mean probabilities over the positions of each document: (documents, languages)."""
    size = np.diff(text.at)
    count = -(-size // PIECE)
    document = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    start = text.at[:-1][document] + nth * PIECE
    inside = np.minimum(PIECE, text.at[1:][document] - start)
    total = np.zeros((len(size), len(network.languages)))
    data = _FOLD[text.data]
    steps = np.arange(PIECE + WARM_UP)[:, None]
    for i in range(0, len(start), TOGETHER):
        at, real = start[i : i + TOGETHER], inside[i : i + TOGETHER]
        low, high = text.at[document[i : i + TOGETHER]], text.at[1:][document[i : i + TOGETHER]]
        read = lambda spot: np.where((spot >= low) & (spot < high), data.take(spot, mode="clip"), OUTSIDE)
        forwards = _states(network, read(at + steps - WARM_UP), 0)[WARM_UP:]
        backwards = _states(network, read(at + steps), 1)[:PIECE]
        odds = forwards @ network.output[:HIDDEN] + backwards @ network.output[HIDDEN:] + network.bias
        np.exp(odds, out=odds)  # states are within 1, so this can't overflow
        odds *= (steps[:PIECE] < real)[:, :, None] / (odds @ np.ones((len(network.bias), 1), np.float32))
        np.add.at(total, document[i : i + TOGETHER], odds.sum(0))
    return total / np.maximum(size, 1)[:, None]


def add_language(spark: SparkSession, docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` for every whole text.

    A text that is null or has no letter gets ``und`` and 0. Columns of ``docs`` that have the
    new names already are replaced.
    """
    small_batches(docs)
    docs = docs.drop("lang_pred", "score")
    shared = spark.sparkContext.broadcast(network)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [probabilities(shared.value, text_of(part.column("text"))) for part in slices(batch)]
            found = np.concatenate([np.zeros((0, len(shared.value.languages))), *parts])
            best = [shared.value.languages[k] for k in found.argmax(1)]
            score = np.clip(found.max(1, initial=0.0), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    scored = docs.mapInArrow(run, docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(letters, F.col("score")).otherwise(0.0)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = fit(fitting_sample(docs, "lang"))
    return add_language(spark, docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
