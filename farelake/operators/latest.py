"""Latest row per key.

The winner of a key is the row with the greatest change time; NULL times lose. Rows tied on
the change time are ordered by tie-break columns, each descending with NULL lowest, so the
result never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.tables import CHANGE_TIME


def order_desc(order_col: str, ties: Sequence[str]) -> list[Column]:
    """Sort order that puts the winning row first."""
    return [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in ties]


def best_row(order_col: str, ties: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """A struct whose ``max`` is the winning row: Spark orders structs field by field with
    NULL lowest, which is exactly the winner rule. ``payload`` columns ride along."""
    fields = [order_col, *ties, *[c for c in payload if c != order_col and c not in ties]]
    return F.struct(*[F.col(c) for c in fields])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = CHANGE_TIME,
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the latest by ``order_col``, ties broken by ``ties``.

    Keys are compared column by column (never concatenated), and a NULL key part is a
    value of its own, so rows with a NULL key form one group. ``ties`` defaults to every
    other column in frame order. The ``row_number() == 1`` shape lets Spark insert a
    partial group limit before the shuffle, so each map task sends at most one row per
    key, which also defuses hot keys.
    """
    keys = list(keys)
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c != order_col]
    w = Window.partitionBy(*keys).orderBy(*order_desc(order_col, ties))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
