"""History layer: type 2 versions of every silver table, snapshotted after each daily run.

A snapshot opens a version for a new key, closes the open version and opens another when
the state's change time is strictly greater than the open version's, and ignores anything
else, including same-time corrections. Open versions end at 9999-12-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.asof import as_of_join
from farelake.operators.latest import latest_per_key
from farelake.operators.replay import (
    RUN,
    RUNS,
    null_key_cumulative,
    OPEN_END,
    VERSION_TAG,
    incremental_replay_history,
    scd_id,
    upsert_replay_history,
)
from farelake.plans.silver import TRIP_COLUMNS, load, to_silver
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME, ENTITIES, TRIPS, with_arrival_day

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _finish(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return df.withColumn("scd_id", scd_id(key)).select(*columns, *VERSION_COLUMNS)


def dimension_history(entity: str, raw: DataFrame, run_time: dt.datetime | Column | None = None) -> DataFrame:
    """All versions of a silver dimension after snapshotting every daily silver run."""
    ent = ENTITIES[entity]
    silver = upsert_replay_history(
        with_arrival_day(raw), ent.key, ent.tie_columns(), shape=lambda df: to_silver(entity, df, run_time)
    )
    columns = [c for c in silver.columns if c not in (*VERSION_COLUMNS, VERSION_TAG)]
    return _finish(silver, ent.key, columns)


def trips_history(raw_trips: DataFrame) -> DataFrame:
    """All versions of silver trips after snapshotting every daily high-water-mark run."""
    versions = incremental_replay_history(with_arrival_day(raw_trips), TRIPS.key, TRIPS.tie_columns())
    return _finish(versions, TRIPS.key, TRIP_COLUMNS)


def history_table(spark: SparkSession, base_dir: str, entity: str, run_time=None) -> DataFrame:
    raw = load(spark, base_dir, entity)
    if entity == "trips":
        return trips_history(raw)
    return dimension_history(entity, raw, run_time)


def open_versions(history: DataFrame) -> DataFrame:
    """Current rows of a history: versions whose valid_to is the open end."""
    return history.where(F.col("valid_to") == F.lit(OPEN_END).cast("timestamp"))


def current_dimension(entity: str, raw: DataFrame, run_time: dt.datetime | Column | None = None) -> DataFrame:
    """Open versions of non-NULL keys of a dimension history, computed directly.

    Equal to ``open_versions(dimension_history(...))`` restricted to non-NULL keys (a join by
    that key never matches the others), but one window pass instead of the whole history: the
    open version is the winner among rows carrying the key's greatest time that arrived on
    that time's first arrival day, or the first day's winner for keys whose first day holds
    only NULL times.
    """
    ent = ENTITIES[entity]
    # Each day's winner first (partial group limit before the shuffle), so a heavy key
    # reaches the per-key window as at most one row per arrival day.
    rows = latest_per_key(
        with_arrival_day(raw).where(F.col(ent.key).isNotNull()),
        [ent.key, ARRIVAL_DAY],
        CHANGE_TIME,
        ent.tie_columns(),
    )
    wk = Window.partitionBy(ent.key)
    rows = rows.withColumn("_first_day", F.min(ARRIVAL_DAY).over(wk))
    first_time = F.max(F.when(F.col(ARRIVAL_DAY) == F.col("_first_day"), F.col(CHANGE_TIME))).over(wk)
    rows = rows.withColumn("_stuck", first_time.isNull())
    order = [
        F.when(F.col("_stuck"), F.col(ARRIVAL_DAY)).asc_nulls_last(),
        F.col(CHANGE_TIME).desc_nulls_last(),
        F.col(ARRIVAL_DAY).asc(),
        *[F.col(c).desc_nulls_last() for c in ent.tie_columns()],
    ]
    winners = (
        rows.withColumn("_rn", F.row_number().over(wk.orderBy(*order)))
        .where(F.col("_rn") == 1)
        .select(*ent.columns)
    )
    silver = to_silver(entity, winners, run_time)
    end = F.lit(OPEN_END).cast("timestamp")
    return silver.withColumns(
        {
            "scd_id": F.lit(None).cast("string"),
            "updated_at": F.col(CHANGE_TIME),
            "valid_from": F.col(CHANGE_TIME),
            "valid_to": end,
            VERSION_TAG: F.lit(""),
        }
    ).withColumn("scd_id", scd_id(ent.key)).drop(VERSION_TAG)


def open_payments(raw: DataFrame) -> DataFrame:
    """Open versions of the payment history, as far as a trip needs them: ``trip_id,
    payment_method, online_payment_status`` and ``versions``, the open versions a row stands for.

    Payments without ``payment_id`` still belong to a trip. The one that run ``r`` inserts is
    versioned again by every later run, so of ``R`` runs it has ``R - r + 1`` open versions.
    """
    ent = ENTITIES["payments"]
    columns = ["trip_id", "payment_method", "online_payment_status", "versions"]
    keyed = current_dimension("payments", raw).withColumn("versions", F.lit(1).cast("long"))
    nulls = to_silver("payments", null_key_cumulative(with_arrival_day(raw), ent.key, ent.tie_columns()).drop(ARRIVAL_DAY))
    nulls = nulls.withColumn("versions", (F.col(RUNS) - F.col(RUN) + 1).cast("long"))
    return keyed.select(*columns).unionByName(nulls.select(*columns))


def version_counts(history: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: number of versions, first valid_from, the open version's
    valid_from and whether the key ever changed."""
    end = F.lit(OPEN_END).cast("timestamp")
    return (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max(F.when(F.col("valid_to") == end, F.col("valid_from"))).alias("current_valid_from"),
        )
        .withColumn("changed", F.col("versions") > 1)
    )


def trip_driver_as_of(trips: DataFrame, driver_history: DataFrame) -> DataFrame:
    """Each trip with the driver version valid when it started."""
    joined = as_of_join(
        trips.select("trip_id", "driver_id", "trip_start_time"),
        driver_history,
        key="driver_id",
        event_time="trip_start_time",
        history_cols=["full_name", "city"],
    )
    return joined.select(
        "trip_id",
        "driver_id",
        "trip_start_time",
        F.col("full_name").alias("driver_name"),
        F.col("city").alias("driver_city"),
        F.col("_valid_from").alias("driver_valid_from"),
    )


def trip_revenue_as_of(trips: DataFrame, driver_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Each trip with the driver and customer versions valid when it started, and its
    revenue per km: the fact as it looked at trip time rather than today."""
    from farelake.functions import cents, ratio_round

    with_driver = as_of_join(
        trips, driver_history, key="driver_id", event_time="trip_start_time", history_cols=["full_name", "city"]
    ).select(
        *trips.columns,
        F.col("full_name").alias("driver_name"),
        F.col("city").alias("driver_city"),
        F.col("_valid_from").alias("driver_valid_from"),
    )
    with_customer = as_of_join(
        with_driver, customer_history, key="customer_id", event_time="trip_start_time",
        history_cols=["full_name", "city"],
    )
    return with_customer.select(
        "trip_id",
        "trip_start_time",
        "driver_id",
        "driver_name",
        "driver_city",
        "driver_valid_from",
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("_valid_from").alias("customer_valid_from"),
        "distance_km",
        "fare_amount",
        ratio_round(cents("fare_amount"), cents("distance_km")).alias("revenue_per_km"),
    )
