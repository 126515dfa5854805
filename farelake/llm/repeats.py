"""Removal of passages that occur earlier in the corpus.

Every run of ``WINDOW`` words gets a Rabin-Karp hash. Spark brings equal hashes together, and
all runs but the first of each (by ``doc_id``, then position) are marked. Marked runs that
touch or overlap make up maximal intervals, whose words are removed.

Each task first settles repetitions among its own documents and sends only the first run of
each kind on. So a passage that stands in a third of all documents still arrives as one run
per batch, not one per document. Hashes have 64 bits and are compared only within a part of
the hash space that an independent hash picks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .parcels import parts_for, squeeze, unsqueeze
from .storage import small_batches
from .words import GATHER_BYTES, mix, slices, text_of, windows, words_of

WINDOW = 20
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
FIRST_ID = -(2**63)


def _runs(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of equal numbers begins, and its length."""
    begin = np.flatnonzero(np.diff(owner, prepend=owner[:1] - 1))
    return begin, np.diff(np.append(begin, len(owner)))


def _hashes(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Hash, other hash, document and first word of each window, in text order."""
    found, done = [], 0
    for piece in slices(batch):
        words = words_of(text_of(piece.column("text")))
        hashes, begin = windows(words, window)
        document = np.searchsorted(words.first, begin, "right") - 1
        found.append((hashes, windows(words, window, _OTHER_BASE)[0], document + done, begin - words.first[document]))
        done += len(piece)
    return tuple(np.concatenate(x) for x in zip(*found))


def _send(parts: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, size=GATHER_BYTES)):
            batch = batch.take(pa.compute.sort_indices(batch, [("key", "ascending"), ("tie", "ascending")]))
            ids, ties = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "tie"))
            hashes, other, document, at = _hashes(batch, window)
            order = np.argsort(hashes, kind="stable")
            # Rows alike in id and text are one document: neither comes before the other.
            same = np.cumsum(np.append(True, (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1])))[document]
            later = np.zeros(len(hashes), bool)
            later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            first = order[np.maximum.accumulate(np.where(later[order], 0, np.arange(len(order))))] if len(order) else order
            later[order] &= (same[order] != same[first]) | (at[order] != at[first])
            part = (other % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            out = []
            for settled in (False, True):
                mine = order[later[order] == settled]
                begin, size = _runs(part[mine])
                for a, n in zip(begin, size):
                    own = mine[a : a + n]
                    start, count = _runs(document[own])
                    who = document[own[start]]
                    out.append((int(part[own[0]]), squeeze(ids[who], ties[who], count, at[own]), None if settled else hashes[own].tobytes()))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "places", "hashes"])

    return run


def bucket(ids: np.ndarray, ties: np.ndarray, buckets: int) -> np.ndarray:
    """The group in which a document meets its marks."""
    return (mix(ids.astype(np.int64).view(np.uint64) ^ mix(ties.astype(np.uint64))) % np.uint64(buckets)).astype(np.int32)


def _mark(buckets: int):
    """For all windows of one part of the hash space: mark those that also start earlier."""

    def run(table: pa.Table) -> pa.Table:
        hashes, columns, settled = [], [], []
        for places, own in zip(table.column("places").to_pylist(), table.column("hashes").to_pylist()):
            ids, ties, count, at = unsqueeze(places, 4)
            (settled if own is None else columns).append((np.repeat(ids, count), np.repeat(ties, count), at))
            if own is not None:
                hashes.append(np.frombuffer(own, np.uint64))
        marked = settled
        if hashes:
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes)
            equal = hashes[order[1:]] == hashes[order[:-1]]
            some = order[np.append(equal, False) | np.append(False, equal)]
            ids, ties, at = (np.concatenate(c)[some] for c in zip(*columns))
            order = np.lexsort((at, ties, ids, hashes[some]))
            ids, ties, at, hashes = ids[order], ties[order], at[order], hashes[some][order]
            new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.zeros(0, int)
            later = (ids != ids[first]) | (ties != ties[first]) | (at != at[first])
            marked = [*settled, (ids[later], ties[later], at[later])]
        ids, ties, at = (np.concatenate(c) for c in zip(*marked)) if marked else (np.zeros(0, np.int64),) * 3
        group = bucket(ids, ties, buckets)
        order = np.lexsort((at, ties, ids, group))
        ids, ties, at, group = ids[order], ties[order], at[order], group[order]
        out = []
        for a, n in zip(*_runs(group)):
            i, t = ids[a : a + n], ties[a : a + n]
            begin = np.flatnonzero(np.append(True, (i[1:] != i[:-1]) | (t[1:] != t[:-1])))
            out.append((int(group[a]), squeeze(i[begin], t[begin], np.diff(np.append(begin, n)), at[a : a + n])))
        return pa.table({"bucket": pa.array([o[0] for o in out], pa.int32()), "marks": pa.array([o[1] for o in out], pa.binary())})

    return run


def intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal word intervals ``[from, to)`` covered by windows that begin at ``starts``."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + window).tolist()))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window whose words also start earlier in the corpus.

    Returns ``doc_id, n_words, removed`` (intervals of word numbers) and ``text``, the kept
    words joined by one space. A null text has no words. Rows that repeat an id come in the
    order of a checksum of their texts; rows alike in id and text get the same result. A null
    id comes first. Other columns aren't read.
    """
    small_batches(docs)
    docs = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("key"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tie"),
    )
    parts = parts_for(docs)
    sent = docs.select("key", "tie", "text").mapInArrow(_send(parts, window), "part int, places binary, hashes binary")
    marks = sent.groupBy("part").applyInArrow(_mark(parts), "bucket int, marks binary")

    def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            body = pa.array([pack.compress(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
            group = bucket(*(batch.column(c).to_numpy() for c in ("key", "tie")), parts)
            columns = [pa.array(group, pa.int32()), *(batch.column(c) for c in ("doc_id", "key", "tie")), body]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "doc_id", "key", "tie", "body"])

    def cut(bodies: pa.Table, marks: pa.Table) -> pa.Table:
        starts: dict[tuple[int, int], list[np.ndarray]] = {}
        for value in marks.column("marks").to_pylist():
            ids, ties, count, at = unsqueeze(value, 4)
            for document, own in zip(zip(ids.tolist(), ties.tolist()), np.split(at, np.cumsum(count)[:-1])):
                starts.setdefault(document, []).append(own)
        unpack, out = zstandard.ZstdDecompressor(), []
        for document, body in zip(zip(*(bodies.column(c).to_pylist() for c in ("key", "tie"))), bodies.column("body").to_pylist()):
            words = unpack.decompress(body).split()  # splits at the white space that ends a word here
            gone = intervals(np.concatenate(starts[document]), window) if document in starts else []
            keep = np.ones(len(words), bool)
            for a, b in gone:
                keep[a:b] = False
            kept = b" ".join(compress(words, keep.tolist()) if gone else words)
            out.append((len(words), [{"from": a, "to": b} for a, b in gone], kept.decode()))
        spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), spans, pa.string()))]
        return pa.table([bodies.column("doc_id"), *columns], names=["doc_id", "n_words", "removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    bodies = docs.mapInArrow(squeezed, f"bucket int, doc_id {kind}, key long, tie long, body binary")
    return (
        bodies.groupBy("bucket")
        .cogroup(marks.groupBy("bucket"))
        .applyInArrow(cut, f"doc_id {kind}, n_words long, removed array<struct<from: long, to: long>>, text string")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and report what is left of each."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return kept.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
