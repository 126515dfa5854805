"""Arrays in binary columns: how many hashes travel through one shuffle.

A row for each hash would cost Spark several times the hash itself. Instead a task gathers the
hashes of many documents and sends one row for each part of the hash space, with the owners
and positions compressed beside them.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 4_000_000


def parts_for(docs: DataFrame, chars: int = PART_CHARS) -> int:
    """Parts of the hash space, so that each holds the words of ``chars`` characters."""
    return 1 + int(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // chars


def squeeze(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed value; near numbers in a row take little room."""
    body = [np.array([len(a) for a in arrays], np.int64).tobytes()]
    for a in arrays:
        steps = np.diff(a.astype(np.int64), prepend=np.int64(0))
        # Equal bytes of all numbers stand together.
        body.append(steps.view(np.uint8).reshape(-1, 8).T.tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(body))


def unsqueeze(value: bytes, count: int) -> list[np.ndarray]:
    """The ``count`` arrays that ``squeeze`` was given, as int64."""
    body = np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.uint8)
    sizes, at, out = body[: 8 * count].view(np.int64), 8 * count, []
    for n in sizes:
        steps = np.ascontiguousarray(body[at : at + 8 * n].reshape(8, n).T).view(np.int64).reshape(n)
        out.append(np.cumsum(steps))
        at += 8 * n
    return out
