"""Words of whole texts as hashed numpy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D. Arrow keeps the texts of a
batch in one UTF-8 buffer; the functions here work on that buffer, so no Python string is
made per document. Hashes are polynomials over random 64-bit byte codes, taken from prefix
sums, and mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000  # text handled at once; a longer document is handled alone
GATHER_BYTES = 8_000_000  # text whose hashes are gathered before they are sent on

_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODES_LOWER = _CODES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept between calls)."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Text(NamedTuple):
    """The UTF-8 bytes of some documents; document i is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Words in text order; document i has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """A string column's bytes; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[at[0] : at[-1]] if body is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return Text(data, at - at[0])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between documents into pieces of about ``size`` text bytes."""
    at = text_of(batch.column(column)).at
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def prefix_sums(data: np.ndarray, lower: bool) -> np.ndarray:
    """Running polynomial over the bytes; differences give the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES_LOWER if lower else _CODES)[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unmixed hashes of the byte ranges ``[start, end)``."""
    return (sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start]


def words_of(text: Text, lower: bool = False, sums: np.ndarray | None = None, gaps: np.ndarray = _SPACE) -> Words:
    """Find and hash all words. ``lower`` folds A-Z only; ``gaps`` marks the bytes between words."""
    data, at = text
    space = gaps[data]
    edge = np.zeros(len(data) + 1, bool)  # a document begins or ends before this byte
    edge[at] = True
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    start = np.flatnonzero(~space & (before | edge[:-1]))
    end = np.flatnonzero(~space & (after | edge[1:])) + 1
    sums = prefix_sums(data, lower) if sums is None else sums
    return Words(mix(range_hashes(sums, start, end)), np.searchsorted(start, at), start, end)


def windows(words: Words, length: int, base: int = int(_BASE)) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every run of ``length`` words that lies within one document.

    Returns the hashes and the index of each run's first word. Another odd ``base`` gives
    independent hashes.
    """
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(np.uint64(base), n), out=sums[1:])
    rolled = (sums[length:] - sums[:-length]) * powers(np.uint64(pow(base, -1, 2**64)), n)[: n - length + 1]
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)  # words up to the document's end
    begin = np.flatnonzero(left[: n - length + 1] >= length)
    return mix(rolled[begin]), begin
