"""As-of join: attach the version of a keyed history that was valid at an event's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_time: str,
    history_key: str | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    history_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join each event to the history version with an equal key whose
    ``[valid_from, valid_to)`` interval holds the event time.

    The join is an equi-join on the key with a range condition, so Spark shuffles both sides
    by key (or broadcasts a small history) instead of comparing all pairs; adaptive
    execution splits a hot key's partition. Versions of one key must not overlap, so an
    event matches at most one version. NULL keys, NULL event times and NULL ``valid_from``
    match nothing.
    """
    history_key = history_key or key
    h = history.where(F.col(history_key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(history_key).alias("_hk"),
        F.col(valid_from).alias("_hf"),
        F.col(valid_to).alias("_ht"),
        *[F.col(c) for c in history_cols],
    )
    cond = (
        (events[key] == h["_hk"])
        & (h["_hf"] <= events[event_time])
        & (events[event_time] < h["_ht"])
    )
    return events.join(h, cond, "left").drop("_hk", "_ht").withColumnRenamed("_hf", "_valid_from")
