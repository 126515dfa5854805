"""Change operators on keyed tables, written as pure functions ``(state, batch) -> state``.

Plain Parquet has no in-place ``MERGE``; callers read the previous state from one location
and write the next state to another (see ``farelake.sources.store``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.tables import CHANGE_TIME

# Mark used when the target table holds no change time at all.
DEFAULT_FLOOR = dt.datetime(1990, 1, 1)


def _align(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], replaces: Column) -> DataFrame:
    """Rows of both tables, where a source row takes the place of a target row with equal keys if
    ``replaces`` is true, and else gives way to it.

    ``replaces`` compares the two rows; there, source columns are named ``_new_<column>``. NULL keys
    equal nothing, so those rows are all kept. One join on the keys reads each table once.
    """
    columns = list(dict.fromkeys([*target.columns, *source.columns]))
    old = _align(target, columns).withColumn("_stored", F.lit(True))
    new = _align(source, columns).select(*[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = old.join(new, [F.col(k) == F.col(f"_new_{k}") for k in keys], "full")
    taken = F.col("_stored").isNull() | F.coalesce(replaces, F.lit(False))
    return joined.select(*[F.when(taken, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def guarded_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_col: str = CHANGE_TIME,
) -> DataFrame:
    """Type 1 upsert under a time guard.

    A source row replaces the whole target row with equal keys when its ``order_col`` is
    greater than or equal to the target's; a NULL on either side never replaces. Source rows
    with no equal target key are inserted (NULL keys equal nothing, so they are always
    inserted). Nothing is deleted. ``source`` must hold one row per key.
    """
    return merge_rows(target, source, keys, F.col(f"_new_{order_col}") >= F.col(order_col))


def create_or_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_col: str = CHANGE_TIME,
) -> DataFrame:
    """First load stores the batch as it is; later loads upsert it under the time guard."""
    if target is None:
        return source
    return guarded_upsert(target, source, keys, order_col)


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace stored rows by key without a time guard: drop target rows whose keys occur
    in the batch, then add the batch. NULL keys match nothing and are never removed."""
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def high_water_filter(
    source: DataFrame,
    target: DataFrame,
    order_col: str = CHANGE_TIME,
    floor: dt.datetime = DEFAULT_FLOOR,
) -> DataFrame:
    """Rows of ``source`` strictly newer than the greatest ``order_col`` in ``target``
    (``floor`` when the target holds none). The mark is an uncorrelated scalar subquery,
    evaluated once and pushed into the scan as a filter value."""
    mark = target.agg(F.max(order_col)).scalar()
    return source.where(F.col(order_col) > F.coalesce(mark, F.lit(floor)))
