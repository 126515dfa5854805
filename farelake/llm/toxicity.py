"""Toxicity classifier with counterfactual regularisation.

A sentence's score is the sum of learned weights of its words; each word has a weight of its
own and shares weights with words that begin alike. A weight counts once in a sentence, however
often its words are repeated there. A document is as toxic as its worst
sentence, so a short insult in a long text counts. Only documents carry labels: in every epoch
the worst sentence so far stands for its document.

Words that merely name a group of people must not raise the score. Wherever a fitted sentence
names one, the term is swapped for another of the same list, and the squared difference of the
two scores is a penalty. This pulls the terms' weights together, so that none of them counts
as toxic by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import fitting_sample, held_out
from .storage import small_batches
from .words import Text, mix, prefix_sums, range_hashes, slices, text_of, words_of

BITS = 18
SENTENCE_WORDS = 24
STEMS = (4, 5, 6)
EPOCHS = 8
RATE = 0.3
DECAY = 1e-3
SWAP_PENALTY = 1.0
TOXIC = 0.5

#: Terms that name groups of people, in English, German, French and Spanish; terms of one list may
#: stand for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "american", "mexican", "chinese"),
    ("women", "men", "immigrants", "refugees", "foreigners", "migrants"),
    ("woman", "man", "immigrant", "refugee", "foreigner", "migrant"),
    ("blind", "deaf", "disabled", "autistic", "old", "young"),
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist", "katholik", "protestant"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten", "katholiken", "protestanten"),
    ("schwul", "lesbisch", "bisexuell", "transgeschlechtlich", "queer"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "amerikaner", "türken", "polen"),
    ("frauen", "männer", "einwanderer", "flüchtlinge", "ausländer", "migranten"),
    ("blinde", "gehörlose", "behinderte", "alte", "junge"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée", "catholique", "protestant"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées", "catholiques", "protestants"),
    ("gay", "lesbienne", "bisexuel", "transgenre", "queer"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "américains", "arabes", "chinois"),
    ("femmes", "hommes", "immigrés", "réfugiés", "étrangers", "migrants"),
    ("aveugles", "sourds", "handicapés", "vieux", "jeunes"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo", "católico", "protestante"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos", "católicos", "protestantes"),
    ("gay", "lesbiana", "bisexual", "transgénero", "queer"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "americanos", "gitanos", "chinos"),
    ("mujeres", "hombres", "inmigrantes", "refugiados", "extranjeros", "migrantes"),
    ("ciegos", "sordos", "discapacitados", "viejos", "jóvenes"),
)

_GAPS = np.ones(256, bool)
_GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False
_STOPS = np.isin(np.arange(256), [*b".!?\n"])


class Model(NamedTuple):
    weight: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Buckets of each word; sentence s starts at word ``start[s]``; document d at sentence ``first[d]``.

    ``once`` has the different buckets of each sentence, from ``once_start[s]`` on.
    """

    buckets: np.ndarray
    start: np.ndarray
    first: np.ndarray
    once: np.ndarray
    once_start: np.ndarray


def sentences(text: Text) -> Sentences:
    """Cut texts at ``.``, ``!``, ``?`` and line ends, and after ``SENTENCE_WORDS`` words at most."""
    sums = prefix_sums(text.data, lower=True)
    words = words_of(text, sums=sums, gaps=_GAPS)
    columns = [words.hashes]
    for n in STEMS:
        end = np.minimum(words.end, words.start + n)
        columns.append(mix(range_hashes(sums, words.start, end) + np.uint64(n)))
    buckets = (np.stack(columns, 1) >> np.uint64(64 - BITS)).astype(np.int32)
    stops = np.cumsum(_STOPS[text.data])[words.start]
    at = np.arange(len(stops))
    new = np.ones(len(stops), bool)
    new[1:] = stops[1:] != stops[:-1]
    new[words.first[:-1][words.first[:-1] < len(new)]] = True
    start = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % SENTENCE_WORDS == 0)
    owner = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(buckets))))
    keys = np.sort(((owner << BITS)[:, None] | buckets).ravel())
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    once_start = np.searchsorted(keys, np.arange(len(start)) << BITS)
    return Sentences(buckets, start, np.searchsorted(start, words.first), keys & ((1 << BITS) - 1), once_start)


def _sentence_scores(model: Model, found: Sentences) -> np.ndarray:
    if not len(found.start):
        return np.zeros(0)
    return np.add.reduceat(model.weight[found.once].astype(np.float64), found.once_start) + model.bias


def log_odds(model: Model, text: Text) -> np.ndarray:
    """The worst sentence's score for each document; the bias alone for one without words."""
    found = sentences(text)
    out = np.full(len(text.at) - 1, float(model.bias))
    some = np.flatnonzero(np.diff(found.first))
    if len(some):
        out[some] = np.maximum.reduceat(_sentence_scores(model, found), found.first[some])
    return out


def _first_guess(docs: Sequence[Sentences], target: np.ndarray) -> np.ndarray:
    """Weights from how many documents of either label hold each bucket."""
    counts = np.zeros((2, 1 << BITS))
    for found, label in zip(docs, target):
        counts[label][np.unique(found.buckets)] += 1
    share = (counts + 0.5) / (np.bincount(target, minlength=2)[:, None] + 1)
    guess = np.log(share[1] / share[0]) * (counts[1] >= 3)
    return (np.maximum(guess, 0) / (1 + len(STEMS))).astype(np.float32)


def _swaps(terms: Sequence[Sequence[str]]) -> dict[int, list[np.ndarray]]:
    """By a term's own bucket, the buckets of the terms that may replace it in any of its lists."""
    out: dict[int, list[np.ndarray]] = {}
    for group in terms:
        rows = [sentences(text_of(pa.array([t]))).buckets[0] for t in group]
        for row in rows:
            out.setdefault(int(row[0]), []).extend(r for r in rows if r is not row)
    return out


def fit(sample: pd.DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = SWAP_PENALTY, seed: int = 7) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1). Without rows of both labels every text gets the
    share of label 1 (or nearly 0 if there are no rows)."""
    target = sample["label"].to_numpy(np.int64)
    if len(np.unique(target)) < 2:
        share = float(target.mean()) if len(target) else 0.0
        return Model(np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rng = np.random.default_rng(seed)
    docs = [sentences(text_of(pa.array([t], pa.string()))) for t in sample["text"]]
    weight, bias, swaps = _first_guess(docs, target), -3.0, _swaps(terms)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(docs)):
            found = docs[i]
            if not len(found.start):
                continue
            worst = int(np.argmax(_sentence_scores(Model(weight, bias), found)))
            rows = found.buckets[found.start[worst] : [*found.start[worst + 1 : worst + 2], len(found.buckets)][0]]
            used = np.unique(rows)
            error = 1 / (1 + np.exp(-(weight[used].sum() + bias))) - target[i]
            weight[used] -= rate * (error + DECAY * weight[used])
            bias -= 0.1 * rate * error
            for row in rows:
                if others := swaps.get(int(row[0])):
                    other = others[rng.integers(len(others))]
                    gap = 2 * penalty * float(weight[row].sum() - weight[other].sum())
                    step = min(rate, 0.4 / (penalty + 1e-9) / (2 * len(row))) * gap / 2
                    np.subtract.at(weight, row, step)
                    np.add.at(weight, other, step)
    return Model(weight, float(bias))


def add_scores(spark: SparkSession, docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of every whole text from 0 to 1; a null text counts as empty.

    A column of ``docs`` that has the new name already is replaced.
    """
    small_batches(docs)
    docs = docs.drop(column)
    shared = spark.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [log_odds(shared.value, text_of(part.column("text"))) for part in slices(batch)]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and predict 1 from a score of ``TOXIC`` on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(fitting_sample(docs, "toxic", labels))
    return add_scores(spark, docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
