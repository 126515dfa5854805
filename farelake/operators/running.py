"""Running totals over the rows of a key, for keys of any size.

A window over a whole key would put all rows of a busy driver into one task. Here a task sorts the
rows of one key and hour only; what came before that hour is carried over from one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(
    df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], sums: Sequence[str] = (), greatest: Sequence[str] = ()
) -> DataFrame:
    """Add ``earlier_<column>``: the sum or greatest value of a column over all earlier rows of the
    same key.

    Rows are ordered by ``time``, then by ``order``; the first row of a key gets NULL. Keys and
    ``time`` must not be NULL.
    """
    hour = [*keys, "_hour"]
    dealt = df.withColumn("_hour", F.date_trunc("hour", time))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*hour).orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    total = {**{c: F.sum for c in sums}, **{c: F.max for c in greatest}}
    hours = dealt.groupBy(*hour).agg(*[f(c).alias(c) for c, f in total.items()])
    carried = hours.select(*hour, *[f(c).over(before).alias(f"_{c}") for c, f in total.items()])

    def joint(column: str) -> Column:
        own, old = total[column](column).over(within), F.col(f"_{column}")
        return F.coalesce(own + old, own, old) if column in sums else F.greatest(own, old)

    found = dealt.join(carried, hour).withColumns({f"earlier_{c}": joint(c) for c in total})
    return found.drop("_hour", *[f"_{c}" for c in total])
