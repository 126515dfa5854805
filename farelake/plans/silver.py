"""Silver layer: cleanse bronze rows, keep each key's latest version, create or upsert.

Each entity job reduces raw rows to one per key first (ties are broken on the raw values, so
cleansing never changes which version wins) and cleanses only the winners. The daily
replays below compute the state that one run per arrival day would leave, in closed form
(see ``farelake.operators.replay``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import (
    email_domain,
    full_name,
    online_payment_status,
    phone_digits,
    upper_text,
)
from farelake.operators.latest import latest_per_key
from farelake.operators.replay import (
    apply_upserts,
    incremental_replay,
    upsert_replay,
)
from farelake.operators.upsert import create_or_upsert
from farelake.tables import (
    ARRIVAL_DAY,
    CHANGE_TIME,
    ENTITIES,
    TRIPS,
    read_entity,
    with_arrival_day,
)

PROCESS_TIME = "process_timestamp"

# Columns of each silver table, in order (process_timestamp last for dimensions).
SILVER_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "email", "phone_number", "city", CHANGE_TIME, "domain", "full_name"],
    "drivers": ["driver_id", "phone_number", "city", "vehicle_id", "driver_rating", CHANGE_TIME, "full_name"],
    "locations": ["location_id", "city", "zone", CHANGE_TIME],
    "payments": [
        "payment_id", "trip_id", "payment_method", "payment_status", "amount", CHANGE_TIME,
        "online_payment_status",
    ],
    "vehicles": ["vehicle_id", "make", "model", "model_year", "vehicle_type", CHANGE_TIME],
}
TRIP_COLUMNS = [
    "trip_id", "driver_id", "customer_id", "vehicle_id", "trip_start_time", "trip_end_time",
    "distance_km", "fare_amount", CHANGE_TIME,
]
DIMENSIONS = ["customers", "drivers", "locations", "payments", "vehicles"]


def _cleanse_customers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "domain": email_domain("email"),
            "phone_number": phone_digits("phone_number"),
            "full_name": full_name("first_name", "last_name"),
        }
    )


def _cleanse_drivers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"phone_number": phone_digits("phone_number"), "full_name": full_name("first_name", "last_name")}
    )


def _cleanse_payments(df: DataFrame) -> DataFrame:
    return df.withColumn("online_payment_status", online_payment_status("payment_method", "payment_status"))


def _cleanse_vehicles(df: DataFrame) -> DataFrame:
    return df.withColumn("make", upper_text("make"))


CLEANSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": _cleanse_customers,
    "drivers": _cleanse_drivers,
    "locations": lambda df: df,
    "payments": _cleanse_payments,
    "vehicles": _cleanse_vehicles,
}


def run_clock(run_time: dt.datetime | Column | None = None) -> Column:
    """The audit stamp of one run: one value for every row of the run."""
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, Column):
        return run_time
    return F.lit(run_time).cast("timestamp")


def to_silver(entity: str, winners: DataFrame, run_time: dt.datetime | Column | None = None) -> DataFrame:
    """Cleanse reduced rows of a dimension and give them the silver layout."""
    cleansed = CLEANSERS[entity](winners)
    extra = [c for c in winners.columns if c not in ENTITIES[entity].columns]
    return cleansed.select(*SILVER_COLUMNS[entity], *extra).withColumn(PROCESS_TIME, run_clock(run_time))


def reduce_entity(entity: str, raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latest row per key of raw landing rows, ties broken on the raw values."""
    ent = ENTITIES[entity]
    keys = keys or [ent.key]
    return latest_per_key(raw, keys, CHANGE_TIME, ent.tie_columns(keys))


def silver_entity(
    entity: str,
    raw: DataFrame,
    previous: DataFrame | None = None,
    run_time: dt.datetime | Column | None = None,
) -> DataFrame:
    """One silver run: reduce, cleanse, stamp; then create (no previous state) or upsert."""
    batch = to_silver(entity, reduce_entity(entity, raw), run_time)
    return create_or_upsert(previous, batch, [ENTITIES[entity].key], CHANGE_TIME)


def trips_first_load(raw_trips: DataFrame) -> DataFrame:
    """First load of silver trips: latest version per trip, nine trip columns."""
    return reduce_entity("trips", raw_trips).select(*TRIP_COLUMNS)


def current_trips(raw_trips: DataFrame) -> DataFrame:
    """Latest version of every non-NULL trip id, all landing columns kept."""
    return reduce_entity("trips", raw_trips.where(F.col(TRIPS.key).isNotNull()))


def silver_replay(entity: str, raw: DataFrame, run_time: dt.datetime | Column | None = None) -> DataFrame:
    """State after one cumulative silver run per arrival day, upserted under the time guard."""
    ent = ENTITIES[entity]
    state = upsert_replay(with_arrival_day(raw), ent.key, ent.tie_columns())
    if entity == "trips":
        return state.select(*TRIP_COLUMNS)
    return to_silver(entity, state, run_time)


def trips_incremental(raw_trips: DataFrame) -> DataFrame:
    """Silver trips after one high-water-mark run per arrival day, replacing by trip id."""
    return incremental_replay(with_arrival_day(raw_trips), TRIPS.key, TRIPS.tie_columns()).select(
        *TRIP_COLUMNS
    )


def upsert_per_batch(
    entity: str,
    state: DataFrame | None,
    raw: DataFrame,
    batch_col: str = ARRIVAL_DAY,
    run_time: dt.datetime | Column | None = None,
) -> DataFrame:
    """Reduce each batch's own rows per key, then apply the batches to ``state`` in order
    under the time guard. ``batch_col`` orders the batches (an arrival day by default)."""
    ent = ENTITIES[entity]
    winners = latest_per_key(raw, [ent.key, batch_col], CHANGE_TIME, ent.tie_columns([ent.key, batch_col]))
    if entity == "trips":
        shaped = winners.select(*TRIP_COLUMNS, batch_col)
    else:
        shaped = to_silver(entity, winners, run_time)
    return apply_upserts(state, shaped, ent.key, CHANGE_TIME, batch_col)


# -- jobs over a folder of tables --------------------------------------------------------


def load(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    return read_entity(spark, base_dir, entity)


def silver_table(spark: SparkSession, base_dir: str, entity: str, run_time=None) -> DataFrame:
    if entity == "trips":
        return trips_first_load(load(spark, base_dir, "trips"))
    return silver_entity(entity, load(spark, base_dir, entity), None, run_time)


def silver_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every silver table after its first load.

    A first load keeps exactly one row per key, the NULL key being one group, so the count
    is that of the distinct keys: a partial aggregation instead of the full reduction.
    """
    parts = []
    for name in [*DIMENSIONS, "trips"]:
        key = ENTITIES[name].key
        keys = load(spark, base_dir, name).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            keys.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_rerun(spark: SparkSession, base_dir: str, entity: str, first_state: DataFrame) -> DataFrame:
    """Second run of a silver job on the same bronze rows, upserted into ``first_state``."""
    return silver_entity(entity, load(spark, base_dir, entity), first_state)
