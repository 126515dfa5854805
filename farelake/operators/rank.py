"""Global ``rank()`` without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` has no partition key, so Spark moves every row into one
task. Here rows are first reduced to one row per distinct value with its count; distinct
values are cut into value ranges at approximate quantiles (only the cut points reach the
driver); each range is ranked in its own task; and the few per-range totals give each range
its offset. Equal values always fall in one range, so ties share a rank, with gaps after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cut_points(df: DataFrame, value_cols: list[str], num_ranges: int) -> dict[str, list]:
    """Approximate quantile cut points of each column, from one aggregation job; only these
    few numbers reach the driver."""
    if num_ranges <= 1:
        return {c: [] for c in value_cols}
    probs = [i / num_ranges for i in range(1, num_ranges)]
    aggs = []
    for i, c in enumerate(value_cols):
        aggs.append(F.percentile_approx(F.col(c), probs, 10000).alias(f"_cuts{i}"))
    row = df.agg(*aggs).first()
    return {c: sorted(set(row[f"_cuts{i}"] or [])) for i, c in enumerate(value_cols)}


def _rank_with_cuts(df: DataFrame, value_col: str, out_col: str, cuts: list, descending: bool) -> DataFrame:
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    value = F.col(value_col)
    if cuts:
        arr = F.array(*[F.lit(c) for c in cuts])
        beyond = (lambda x: x > value) if descending else (lambda x: x < value)
        bucket = F.when(value.isNull(), F.lit(len(cuts) + 1)).otherwise(F.size(F.filter(arr, beyond)))
    else:
        bucket = F.when(value.isNull(), F.lit(1)).otherwise(F.lit(0))
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()

    ranged = counts.withColumn("_b", bucket.cast("int"))
    totals = ranged.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    before_range = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(before_range), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # At most num_ranges + 1 rows: safe to broadcast.
    ranked = ranked.join(F.broadcast(offsets), "_b").select(
        F.col(value_col).alias("_v"), (F.col("_off") + F.col("_before") + 1).cast("int").alias(out_col)
    )
    return df.join(ranked, df[value_col].eqNullSafe(ranked["_v"]), "left").drop("_v")


def global_ranks(
    df: DataFrame,
    ranks: list[tuple[str, str]],
    descending: bool = True,
    num_ranges: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add one SQL ``rank()`` column per ``(value_col, out_col)`` pair, over all rows, NULLs
    last.

    With ``materialize`` the input is first checkpointed to the shared checkpoint folder,
    so every job below reads it instead of recomputing everything upstream. Cut points for
    every column come from a single job, and each value range is ranked in its own task.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    if materialize:
        df = df.checkpoint(eager=True)
    cuts = _cut_points(df, [c for c, _ in ranks], num_ranges)
    for value_col, out_col in ranks:
        df = _rank_with_cuts(df, value_col, out_col, cuts[value_col], descending)
    return df


def global_rank(
    df: DataFrame,
    value_col: str,
    out_col: str,
    descending: bool = True,
    num_ranges: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``out_col`` = SQL ``rank()`` of ``value_col`` over all rows, NULLs last."""
    return global_ranks(df, [(value_col, out_col)], descending, num_ranges, materialize)
