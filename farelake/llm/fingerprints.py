"""Document fingerprints: Merkle trees over passages and sections.

A text is cut into passages at line ends, sentence ends and, in long sentences, after words
picked by their hash, so that an edit moves no cut beyond its own passage. Passages are the
leaves; a section is a run of passages that again ends at one picked by its hash; the root
covers all sections. Equal roots mean equal texts. Below differing roots, equal sections are
skipped and the remaining leaves show where two texts differ.

A fingerprint is written as ``root:section.section...``, a section as its leaves of eight
hexadecimal digits each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import small_batches
from .words import mix, prefix_sums, range_hashes, text_of, words_of

PASSAGE_WORDS = 8  # a word ends a passage by its hash once in so many
SECTION_PASSAGES = 8
TOGETHER = 400  # documents handled at once
_ENDS = np.isin(np.arange(256), [*b".!?\n"])
FIRST_ID = -(2**63)


def trees(texts: list[str]) -> list[tuple[str, np.ndarray]]:
    """Fingerprint and leaves of each text."""
    text = text_of(pa.array(texts, pa.large_string()))
    sums = prefix_sums(text.data, lower=False)
    words = words_of(text, sums=sums)
    after = np.append(text.data, 10)[np.minimum(words.end, len(text.data))]
    last = _ENDS[text.data[words.end - 1]] | (after == 10) | (words.hashes % np.uint64(PASSAGE_WORDS) == 0)
    # A passage runs up to the next one's first word, so white space counts too.
    begin = np.union1d(words.start[1:][last[:-1]], text.at[:-1][np.diff(text.at) > 0])
    leaves = mix(range_hashes(sums, begin, np.append(begin[1:], len(text.data)))) if len(begin) else np.zeros(0, np.uint64)
    short = (leaves >> np.uint64(32)).astype(">u4")
    ends = leaves % np.uint64(SECTION_PASSAGES) == 0
    first = np.searchsorted(begin, text.at)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        cuts = [a, *(np.flatnonzero(ends[a : b - 1]) + a + 1), b] if b > a else [a]
        nodes = b"".join(hashlib.blake2b(leaves[i:j].tobytes(), digest_size=16).digest() for i, j in zip(cuts, cuts[1:]))
        root = hashlib.blake2b(nodes, digest_size=16).hexdigest()
        out.append((f"{root}:" + ".".join(short[i:j].tobytes().hex() for i, j in zip(cuts, cuts[1:])), np.unique(short[a:b])))
    return out


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1."""
    if one.split(":")[0] == other.split(":")[0]:
        return 1.0
    return _overlap(*({s[i : i + 8] for s in f.split(":")[1].split(".") for i in range(0, len(s), 8)} for f in (one, other)))


def differing_sections(one: str, other: str) -> list[int]:
    """Numbers, from 0, of the sections of ``one`` that ``other`` lacks: where it was edited."""
    if one.split(":")[0] == other.split(":")[0]:
        return []
    there = set(other.split(":")[1].split("."))
    return [i for i, section in enumerate(one.split(":")[1].split(".")) if section not in there]


def _overlap(one: set, other: set) -> float:
    return 2 * len(one & other) / max(1, len(one) + len(other))


def _same(one: tuple[str, np.ndarray], other: tuple[str, np.ndarray]) -> float:
    if one[0][:32] == other[0][:32]:
        return 1.0
    both = np.concatenate([one[1], other[1]])
    both.sort()
    return 2 * int((both[1:] == both[:-1]).sum()) / max(1, len(both))


def with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Deal documents out so that each partition can be read in order of ``doc_id``.

    Ids are cut into ranges at their quantiles. Behind each range (``behind`` = 1) comes a copy
    of the next range's first document, behind the last range one of the very first document.
    Returns ``part, behind, key, doc_id, text``; documents without an id come first.
    """
    docs = docs.select("doc_id", "text").withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)))
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bounds = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    docs = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b <= F.col("key").cast("double"))))
    heads = sorted(docs.groupBy("part").agg(F.min("key").alias("key")).collect())  # a row for each range
    if not heads:
        return docs.withColumn("behind", F.lit(0)).select("part", "behind", "key", "doc_id", "text")
    ahead = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    copies = F.create_map(*[F.lit(x) for pair in ahead for x in pair])[F.col("key")]
    place = lambda part, behind: F.struct(part.cast("int").alias("part"), F.lit(behind).alias("behind"))
    places = F.when(copies.isNull(), F.array(place(F.col("part"), 0))).otherwise(F.array(place(F.col("part"), 0), place(copies, 1)))
    return (
        docs.withColumn("place", F.explode(places))
        .select("place.part", "place.behind", "key", "doc_id", "text")
        .repartition("part")
        .sortWithinPartitions("part", "behind", "key", "text")
    )


def _compare(rows: list[tuple[int | None, str]]) -> list[tuple]:
    """Results for all rows but the last, whose text only serves the one before."""
    texts = [text for _, text in rows]
    edited = []
    for text, following in zip(texts, texts[1:]):
        cut = len(text) // 4
        edited.append(text[: len(text) - cut] + following[:cut])
    own, changed = trees(texts), trees(edited)
    return [
        (doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), tree[0], tree_new[0], _same(tree, tree_new), _same(tree, tree_next))
        for (doc_id, text), new, tree, tree_new, tree_next in zip(rows, edited, own, changed, own[1:])
    ]


def fingerprint_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited version of it.

    The edit replaces the last quarter of a text by as many first characters of the next
    document in order of ``doc_id`` (the last is followed by the first). Null texts count as
    empty; repeated ids are ordered by text. Other columns aren't read.
    """
    small_batches(docs)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int | None, str]] = []
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                piece = batch.slice(at, TOGETHER)
                out = []
                for behind, doc_id, text in zip(*(piece.column(c).to_pylist() for c in ("behind", "doc_id", "text"))):
                    if not behind:
                        waiting.append((doc_id, text or ""))
                    elif waiting:  # the first copy ends a range
                        out += _compare([*waiting, (doc_id, text or "")])
                        waiting = []
                if len(waiting) > 1:
                    out += _compare(waiting)
                    waiting = waiting[-1:]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return with_next(spark, docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_edits(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
