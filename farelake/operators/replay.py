"""Daily replays of the silver loads, computed in closed form.

The silver layer is refreshed once per arrival day: run ``d`` sees every landing row that
arrived on or before ``d``. Replaying hundreds of days as hundreds of Spark jobs would not
scale, so each replay below is rewritten as a handful of set operations whose result is
provably the same as the day-by-day loop. Notation: for a key ``k``, ``R_d(k)`` is the
latest-per-key winner among the rows of ``k`` that arrived on or before ``d``.

Guarded upsert replay (cumulative reduction, ``>=`` guard, NULL never replaces)
    The winner's change time at run ``d`` is the running maximum of ``k``'s times, so it
    never falls: every run replaces the stored row, *unless* the first stored row has a
    NULL time, which then sticks forever. Hence the final row of ``k`` is the winner over
    all of its rows, or, when every row of its first arrival day has a NULL time, the
    winner of that first day. A NULL key never matches, so every run from the first day a
    NULL-key row arrived inserts that run's cumulative NULL-key winner again.

Type 2 snapshot of that replay (``>`` on the open version's time)
    A version opens at each run where the running maximum time strictly rises. For a time
    level ``L`` of key ``k`` let ``a_L`` be the first arrival day of a row with time ``L``;
    ``L`` opens a version iff no row with a greater time arrived on or before ``a_L``, and
    the version's content is the winner among rows with time ``L`` that arrived on ``a_L``.
    Keys stuck on a NULL first time keep one version. The NULL-key rows of the state are
    inserted again at every later snapshot: the row added by run ``r`` is versioned once by
    every run ``s >= r``.

High-water-mark load (strict ``>`` against the stored maximum, replace without guard)
    Rows of the first run are all taken. A row arriving at a later run ``j`` is considered
    only at ``j`` and is taken iff its time exceeds ``H_j``, the stored maximum after run
    ``j-1`` (1990-01-01 when NULL). The stored maximum depends only on the per-day maxima.
    The final row of a key is the winner of its taken rows of the last day that took any;
    NULL keys keep one row per day that took any.

All per-day tables hold one row per arrival day. Their size is bounded by the calendar, not
by the data, which is what makes broadcasting them and ordering them in one task safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.latest import best_row, latest_per_key, order_desc
from farelake.operators.upsert import DEFAULT_FLOOR
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME

# Valid-to of an open history version.
OPEN_END = dt.datetime(9999, 12, 31)
RUN = "_run"
RUNS = "_runs"
VERSION_TAG = "_version_tag"


def _data_columns(rows: DataFrame, day_col: str) -> list[str]:
    return [c for c in rows.columns if c not in (day_col, RUN, RUNS)]


def run_days(rows: DataFrame, day_col: str = ARRIVAL_DAY) -> DataFrame:
    """Distinct arrival days with their run number (1-based) and the number of runs."""
    days = rows.select(day_col).where(F.col(day_col).isNotNull()).distinct()
    ordered = Window.orderBy(day_col)
    whole = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return days.withColumn(RUN, F.row_number().over(ordered)).withColumn(
        RUNS, F.count(F.lit(1)).over(whole)
    )


def null_key_cumulative(
    rows: DataFrame,
    key: str,
    ties: Sequence[str],
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    days: DataFrame | None = None,
) -> DataFrame:
    """For every run from the first day a NULL-key row arrived, the winner among the NULL-key
    rows that arrived so far. Per-day winners come from a partial aggregation (so a heavy
    NULL group never lands on one task); the running winner is then taken over days."""
    cols = _data_columns(rows, day_col)
    days = days if days is not None else run_days(rows, day_col)
    per_day = (
        rows.where(F.col(key).isNull())
        .groupBy(day_col)
        .agg(F.max(best_row(order_col, ties, cols)).alias("_best"))
    )
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        days.join(per_day, day_col, "left")
        .withColumn("_cum", F.max("_best").over(running))
        .where(F.col("_cum").isNotNull())
    )
    return cum.select(day_col, RUN, RUNS, *[F.col(f"_cum.{c}").alias(c) for c in cols])


def _first_day_flags(rows: DataFrame, key: str, order_col: str, day_col: str) -> DataFrame:
    wk = Window.partitionBy(key)
    flagged = rows.withColumn("_first_day", F.min(day_col).over(wk))
    first_time = F.max(F.when(F.col(day_col) == F.col("_first_day"), F.col(order_col))).over(wk)
    return flagged.withColumn("_first_has_time", first_time.isNotNull())


def upsert_replay(
    rows: DataFrame,
    key: str,
    ties: Sequence[str],
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
) -> DataFrame:
    """State after one cumulative reduce-and-upsert run per arrival day.

    ``rows`` are raw landing rows with an arrival-day column; the result has the same
    columns without it. See the module docstring for why this equals the daily loop.
    """
    cols = _data_columns(rows, day_col)
    # Each day's winner first: a partial group limit before the shuffle, so a key holding a
    # large share of all rows reaches its window as at most one row per arrival day.
    daily = latest_per_key(rows.where(F.col(key).isNotNull()), [key, day_col], order_col, ties)
    keyed = _first_day_flags(daily, key, order_col, day_col)
    order = [
        F.when(~F.col("_first_has_time"), F.col(day_col)).asc_nulls_last(),
        *order_desc(order_col, ties),
    ]
    final = (
        keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        .where(F.col("_rn") == 1)
        .select(*cols)
    )
    nulls = null_key_cumulative(rows, key, ties, order_col, day_col).select(*cols)
    return final.unionByName(nulls)


def _version_columns(valid_from: Column, valid_to: Column, tag: Column) -> dict[str, Column]:
    return {
        "updated_at": valid_from,
        "valid_from": valid_from,
        "valid_to": valid_to,
        VERSION_TAG: tag,
    }


def upsert_replay_history(
    rows: DataFrame,
    key: str,
    ties: Sequence[str],
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """All type 2 versions after snapshotting the upsert replay's state after every run.

    Returns the winner rows plus ``updated_at``, ``valid_from``, ``valid_to`` and a tag that
    makes NULL-key versions distinct. ``shape`` (for example cleansing) is applied to each
    distinct state row before NULL-key rows are replicated across snapshots; it must keep
    the key and ``order_col``.
    """
    cols = _data_columns(rows, day_col)
    shape = shape or (lambda df: df)
    end = F.lit(OPEN_END).cast("timestamp")
    # Each day's winner first: the window below sees at most one row per key and arrival day,
    # and a version's content is always the winner of the day that opens it.
    arrived = rows.where(F.col(key).isNotNull() & F.col(day_col).isNotNull())
    by_day = Window.partitionBy(key).orderBy(day_col)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    daily = latest_per_key(arrived, [key, day_col], order_col, ties).withColumns({
        "_pos": F.row_number().over(by_day),
        "_stuck": F.first(order_col).over(by_day).isNull(),
        "_before": F.max(order_col).over(earlier),
    })
    # A key's first day opens a version, later days do when the running maximum time rises.
    # If the first day carries only NULL times, its version is never closed.
    rises = ~F.col("_stuck") & (F.col(order_col) > F.col("_before"))
    opens = daily.where((F.col("_pos") == 1) | rises)
    opens = opens.withColumn("_to", F.coalesce(F.lead(order_col).over(by_day), end)).select(*cols, "_to")
    keyed = shape(opens).withColumns(_version_columns(F.col(order_col), F.col("_to"), F.lit(""))).drop("_to")

    # NULL keys: the row inserted by run r is versioned again by every run s >= r.
    nulls = shape(null_key_cumulative(rows, key, ties, order_col, day_col).select(*cols, RUN, RUNS))
    # The running winner comes out of one task; its few rows are dealt out before they multiply.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nulls = nulls.repartition(tasks, RUN).withColumn("_snap", F.explode(F.sequence(F.col(RUN), F.col(RUNS))))
    tag = F.concat_ws("/", F.col(RUN).cast("string"), F.col("_snap").cast("string"))
    nulls = nulls.withColumns(_version_columns(F.col(order_col), end, tag)).drop(RUN, RUNS, "_snap")

    return keyed.unionByName(nulls)


def high_water_marks(
    rows: DataFrame,
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    floor: dt.datetime = DEFAULT_FLOOR,
    stored_max: dt.datetime | None = None,
    first_run: bool = True,
) -> DataFrame:
    """Per arrival day: run number, number of runs and ``_mark``, the stored maximum that a
    row arriving that day must exceed (NULL on the very first run, which takes everything).

    ``stored_max`` and ``first_run`` continue from an existing table, so a stream can apply
    the same rule to each micro-batch.
    """
    per_day = rows.where(F.col(day_col).isNotNull()).groupBy(day_col).agg(
        F.max(order_col).alias("_m")
    )
    ordered = Window.orderBy(day_col)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    floor_lit = F.lit(floor).cast("timestamp")
    base = F.lit(stored_max).cast("timestamp")
    d = (
        per_day.withColumn(RUN, F.row_number().over(ordered))
        .withColumn(RUNS, F.count(F.lit(1)).over(whole))
        .withColumn("_m1", F.first("_m").over(whole))
    )
    is_first = (F.col(RUN) == 1) & F.lit(first_run)
    # The stored maximum only ever rises. Once it holds a time, a day's maximum raises it
    # whenever it is greater; before that, only times above the floor are taken at all.
    seeded = base.isNotNull() | (F.lit(first_run) & F.col("_m1").isNotNull())
    eligible = F.when(is_first | seeded | (F.col("_m") > floor_lit), F.col("_m"))
    d = d.withColumn("_e", F.greatest(base, F.max(eligible).over(running)))
    previous = F.coalesce(F.lag("_e").over(ordered), base)
    d = d.withColumn("_mark", F.when(~is_first, F.coalesce(previous, floor_lit)))
    return d.select(day_col, RUN, RUNS, "_mark")


def high_water_taken(
    rows: DataFrame,
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    floor: dt.datetime = DEFAULT_FLOOR,
    stored_max: dt.datetime | None = None,
    first_run: bool = True,
) -> DataFrame:
    """Rows that the daily high-water-mark load takes, with their run number."""
    marks = high_water_marks(rows, order_col, day_col, floor, stored_max, first_run)
    # One row per arrival day: bounded by the calendar, safe to broadcast.
    joined = rows.join(F.broadcast(marks), day_col)
    return joined.where(F.col("_mark").isNull() | (F.col(order_col) > F.col("_mark"))).drop("_mark")


def incremental_replay(
    rows: DataFrame,
    key: str,
    ties: Sequence[str],
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    floor: dt.datetime = DEFAULT_FLOOR,
    stored_max: dt.datetime | None = None,
    first_run: bool = True,
) -> DataFrame:
    """Rows that one high-water-mark run per arrival day leaves for each key (the last
    taken version per key; one row per taking day for NULL keys). With no stored table
    this is the whole table; otherwise replace the stored rows by key with it."""
    cols = _data_columns(rows, day_col)
    taken = high_water_taken(rows, order_col, day_col, floor, stored_max, first_run)
    group = [F.col(key), F.when(F.col(key).isNull(), F.col(day_col))]
    w = Window.partitionBy(*group).orderBy(F.col(day_col).desc(), *order_desc(order_col, ties))
    return taken.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def incremental_replay_history(
    rows: DataFrame,
    key: str,
    ties: Sequence[str],
    order_col: str = CHANGE_TIME,
    day_col: str = ARRIVAL_DAY,
    floor: dt.datetime = DEFAULT_FLOOR,
) -> DataFrame:
    """All type 2 versions after snapshotting the high-water-mark table after every run."""
    cols = _data_columns(rows, day_col)
    end = F.lit(OPEN_END).cast("timestamp")
    taken = high_water_taken(rows, order_col, day_col, floor)
    per_run = latest_per_key(taken, [key, day_col], order_col, ties)

    keyed = per_run.where(F.col(key).isNotNull())
    by_day = Window.partitionBy(key).orderBy(day_col)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Every later run's row has a strictly greater time and opens a version, unless the
    # first version's time is NULL: comparisons with NULL fail, so it stays open for good.
    keyed = keyed.withColumn("_first_null", F.first(order_col).over(whole).isNull()).withColumn(
        "_pos", F.row_number().over(by_day)
    )
    keyed = keyed.where(~F.col("_first_null") | (F.col("_pos") == 1))
    next_from = F.lead(order_col).over(Window.partitionBy(key).orderBy(day_col))
    keyed = keyed.select(*cols, day_col).withColumns(
        _version_columns(F.col(order_col), F.coalesce(next_from, end), F.lit(""))
    ).drop(day_col)

    nulls = per_run.where(F.col(key).isNull())
    nulls = nulls.withColumn("_snap", F.explode(F.sequence(F.col(RUN), F.col(RUNS))))
    nulls = nulls.select(*cols, RUN, "_snap").withColumns(
        _version_columns(
            F.col(order_col), end, F.concat_ws("/", F.col(RUN).cast("string"), F.col("_snap").cast("string"))
        )
    ).drop(RUN, "_snap")
    return keyed.unionByName(nulls)


def _resolve_upserts(cand: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    wk = Window.partitionBy(key)
    cand = cand.withColumn("_first_pos", F.min("_pos").over(wk))
    first_time = F.max(F.when(F.col("_pos") == F.col("_first_pos"), F.col(order_col))).over(wk)
    cand = cand.withColumn("_first_null", first_time.isNull())
    order = [
        F.when(F.col("_first_null"), F.col("_pos")).asc_nulls_last(),
        F.col(order_col).desc_nulls_last(),
        F.col("_pos").desc(),
    ]
    return (
        cand.withColumn("_rn", F.row_number().over(wk.orderBy(*order)))
        .where(F.col("_rn") == 1)
        .select(*cols)
    )


def apply_upserts(
    state: DataFrame | None,
    winners: DataFrame,
    key: str,
    order_col: str = CHANGE_TIME,
    pos_col: str = ARRIVAL_DAY,
) -> DataFrame:
    """Apply a sequence of guarded upsert batches to ``state`` in one pass.

    ``winners`` holds one row per key and batch, the batch's position in ``pos_col``
    (ascending = applied later). Chaining ``>=`` upserts reduces to: the first row of a key
    (the stored one, else its first batch's) sticks when its time is NULL; otherwise the
    greatest time wins and, among equal times, the latest batch. NULL keys are all kept.

    Only stored rows whose key occurs in the batches are resolved; the rest pass through.
    The batches' keys split the state with a semi and an anti join, which adaptive execution
    broadcasts when the batches are small, so an unchanged state is scanned, not shuffled.
    """
    cols = [c for c in winners.columns if c != pos_col]
    cand = winners.withColumn("_pos", F.col(pos_col)).drop(pos_col)
    keyed = cand.where(F.col(key).isNotNull())
    new_nulls = cand.where(F.col(key).isNull()).select(*cols)
    if state is None:
        return _resolve_upserts(keyed, key, order_col, cols).unionByName(new_nulls)
    stored = state.select(*cols)
    stored_keyed = stored.where(F.col(key).isNotNull())
    touched = keyed.select(key).distinct()
    untouched = stored_keyed.join(touched, key, "left_anti")
    affected = stored_keyed.join(touched, key, "left_semi").withColumn("_pos", F.lit(""))
    resolved = _resolve_upserts(affected.unionByName(keyed), key, order_col, cols)
    return (
        untouched.unionByName(resolved)
        .unionByName(stored.where(F.col(key).isNull()))
        .unionByName(new_nulls)
    )


def scd_id(key: str, order_col: str = CHANGE_TIME) -> Column:
    """Version id: MD5 of key, change time and the NULL-key version tag."""
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(F.col(key).cast("string"), F.lit("~")),
            F.coalesce(F.col(order_col).cast("string"), F.lit("~")),
            F.col(VERSION_TAG),
        )
    )
