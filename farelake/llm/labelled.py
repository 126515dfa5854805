"""Labelled documents for fitting: a bounded sample, and the split that holds rows out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 6_000
FIT_CHARS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fitting_sample(
    docs: DataFrame, label: str, labels: DataFrame | None = None, rows: int = FIT_ROWS, chars: int = FIT_CHARS
) -> pd.DataFrame:
    """Up to ``rows`` labelled texts of at most ``chars`` characters, as ``text`` and ``label``.

    ``label`` names a column of ``labels`` (joined by ``doc_id``), or of ``docs`` if there is no
    such table. Only rows that aren't held out are taken, in the order of a hash of their id,
    so a rerun fits on the same rows. ``rows * chars`` bounds what reaches the driver.
    """
    pick = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = F.col(label).isNotNull() & ~held_out(F.col("doc_id"))
    texts = docs.where(F.col("text").isNotNull() & (F.length("text") <= chars))
    source = labels if labels is not None else texts
    marks = source.where(known).select("doc_id", F.col(label).alias("label")).orderBy(*pick, "label").limit(2 * rows)
    sample = texts.select("doc_id", "text").join(F.broadcast(marks), "doc_id")  # at most 2 * rows labels
    return sample.orderBy(*pick, "text", "label").limit(rows).toPandas()[["text", "label"]]
