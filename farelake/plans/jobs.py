"""Runnable jobs: each takes a session and the folder holding the landing tables
(``<base_dir>/<entity>.parquet``) and returns the job's result as a DataFrame.

Jobs that must leave files behind (ingest, streams, state tables) write under a fresh folder
inside the cluster's shared ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans import activity, backfill, daily, fares, forecast, identity
from farelake.plans import history as hist
from farelake.plans import marts, reports, shifts, silver
from farelake.plans.silver import load
from farelake.session import job
from farelake.sources.store import VersionedTable, checkpoint_table, new_work_dir
from farelake.tables import ENTITIES, ENTITY_ORDER, arrival_day


def _table_job(make):
    """A job that writes its table in full under a new folder and returns what it reads back."""

    @job
    @functools.wraps(make)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return checkpoint_table(make(spark, base_dir), new_work_dir(spark, make.__name__))

    return run


def _stored_silver(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """First run of a silver table: create it, log its row count and read it back."""
    table = VersionedTable(spark, new_work_dir(spark, f"silver-{entity}"))
    daily.load_silver(entity, load(spark, base_dir, entity), table, run=1)
    return table.read()


# -- silver ------------------------------------------------------------------------------


@job
def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_silver(spark, base_dir, "customers")


@job
def silver_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_silver(spark, base_dir, "drivers")


@job
def silver_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_silver(spark, base_dir, "locations")


@job
def silver_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_silver(spark, base_dir, "payments")


@job
def silver_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_silver(spark, base_dir, "vehicles")


@_table_job
def silver_trips_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_table(spark, base_dir, "trips")


@job
def silver_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_row_counts(spark, base_dir)


@job
def silver_customers_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_replay("customers", load(spark, base_dir, "customers"))


@_table_job
def silver_trips_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.trips_incremental(load(spark, base_dir, "trips"))


@job
def silver_trips_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_replay("trips", load(spark, base_dir, "trips"))


@job
def silver_rerun_idempotence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run silver customers twice on the same rows; the second run upserts into the first
    run's stored table. The first run is written out so each run has its own clock."""
    first = checkpoint_table(
        silver.silver_table(spark, base_dir, "customers"), new_work_dir(spark, "silver-customers-run1")
    )
    return silver.silver_rerun(spark, base_dir, "customers", first)


# -- history -----------------------------------------------------------------------------


@_table_job
def history_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "customers")


@_table_job
def history_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "drivers")


@_table_job
def history_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "locations")


@_table_job
def history_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "payments")


@_table_job
def history_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "vehicles")


@_table_job
def history_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_table(spark, base_dir, "trips")


@job
def history_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.open_versions(hist.history_table(spark, base_dir, "drivers"))


@job
def history_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.version_counts(hist.history_table(spark, base_dir, "customers"), "customer_id")


@job
def trip_driver_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = silver.trips_incremental(load(spark, base_dir, "trips"))
    return hist.trip_driver_as_of(trips, hist.history_table(spark, base_dir, "drivers"))


# -- runs that continue ----------------------------------------------------------------------


SECOND_RUN_DAY = "2024-01-01"


def _two_runs(spark: SparkSession, base_dir: str, second_day: str, name: str, step: Callable[[daily.Warehouse, int], object]) -> list:
    """Load the silver tables twice: from the rows that landed before ``second_day``, then from
    all, continuing from the stored tables. ``step`` follows each run."""
    store, done = daily.Warehouse(spark, new_work_dir(spark, name)), []
    for run in (1, 2):
        landed = {e: load(spark, base_dir, e) for e in ENTITY_ORDER}
        if run == 1:
            landed = {e: rows.where(arrival_day() < second_day) for e, rows in landed.items()}
        store.load(landed, run)
        done.append(step(store, run))
    return done


@job
def silver_second_run(spark: SparkSession, base_dir: str, second_day: str = SECOND_RUN_DAY) -> DataFrame:
    """Create the silver tables, continue from them when more rows have landed, and report for
    each run how many rows it added and changed."""
    report = lambda store, run: [store.changes(e, run) for e in ENTITY_ORDER]
    return functools.reduce(DataFrame.unionByName, sum(_two_runs(spark, base_dir, second_day, "silver-runs", report), []))


@job
def history_second_run(spark: SparkSession, base_dir: str, second_day: str = SECOND_RUN_DAY) -> DataFrame:
    """Snapshot the silver tables after each of two runs, and return the versions in all histories."""

    def snapshots(store: daily.Warehouse, run: int) -> daily.Warehouse:
        store.add_snapshots(ENTITY_ORDER, run)
        return store

    store = _two_runs(spark, base_dir, second_day, "history-runs", snapshots)[-1]
    versions = lambda e: store.history(e).read().select(
        F.lit(e).alias("table_name"), F.col(ENTITIES[e].key).alias("record_key"), "opened_in_run", "valid_from", "valid_to"
    )
    return functools.reduce(DataFrame.unionByName, map(versions, ENTITY_ORDER))


@job
def history_backfill(spark: SparkSession, base_dir: str, second_day: str = SECOND_RUN_DAY) -> DataFrame:
    """Store the full history of each entity in two runs, the second of which merges only the rows that
    landed since the first, and return the versions of all."""
    folder = new_work_dir(spark, "full-history")
    table = lambda e: VersionedTable(spark, f"{folder}/{e}")
    early = F.coalesce(arrival_day() < second_day, F.lit(False))
    for run, landed in ((1, early), (2, ~early)):
        daily.in_parallel(lambda e: backfill.extend_history(e, load(spark, base_dir, e).where(landed), table(e), run), ENTITY_ORDER)
    versions = lambda e: table(e).read().select(
        F.lit(e).alias("table_name"), F.col(ENTITIES[e].key).alias("record_key"), "valid_from", "valid_to", "first_arrival", "arrived_late"
    )
    return functools.reduce(DataFrame.unionByName, map(versions, ENTITY_ORDER))


# -- marts -------------------------------------------------------------------------------


def _mart_inputs(spark: SparkSession, base_dir: str, *dims: str) -> list[DataFrame]:
    trips = silver.trips_incremental(load(spark, base_dir, "trips"))
    current = lambda d, raw: hist.open_payments(raw) if d == "payments" else hist.current_dimension(d, raw)
    return [trips, *[current(d, load(spark, base_dir, d)) for d in dims]]


@_table_job
def trip_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    trips, drivers, customers, locations, payments = _mart_inputs(
        spark, base_dir, "drivers", "customers", "locations", "payments"
    )
    return marts.trip_revenue(trips, drivers, customers, locations, payments)


@_table_job
def driver_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.driver_performance(*_mart_inputs(spark, base_dir, "drivers"))


@_table_job
def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.customer_segments(*_mart_inputs(spark, base_dir, "customers"))


@job
def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = marts.monthly_revenue(*_mart_inputs(spark, base_dir, "payments"))
    return checkpoint_table(mart, new_work_dir(spark, "monthly-revenue")).orderBy("trip_year", "trip_month")


@job
def monthly_revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.monthly_revenue(
        *_mart_inputs(spark, base_dir, "payments"),
        growth_by=("payment_method", "online_payment_status"),
    )


@job
def payment_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.payment_success_rate(*_mart_inputs(spark, base_dir, "payments"))


# -- reports -----------------------------------------------------------------------------


def _current_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.current_trips(load(spark, base_dir, "trips"))


@job
def revenue_by_pickup_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_pickup_city(
        _current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "locations")
    )


@job
def vehicle_make_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.vehicle_make_revenue(
        _current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "vehicles")
    )


@job
def email_domain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.email_domain_share(silver.silver_table(spark, base_dir, "customers"))


@job
def hourly_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_demand_profile(_current_trips(spark, base_dir))


@job
def customer_driver_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_driver_pairs(_current_trips(spark, base_dir))


@job
def driver_monthly_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.driver_monthly_earnings(_current_trips(spark, base_dir))


@job
def city_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.city_flow_matrix(
        _current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "locations")
    )


@job
def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_current_trips(spark, base_dir))


@job
def payment_method_mix_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_method_mix_by_city(
        silver.silver_table(spark, base_dir, "payments"),
        _current_trips(spark, base_dir),
        silver.silver_table(spark, base_dir, "customers"),
    )


@job
def top_drivers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_drivers_monthly(_current_trips(spark, base_dir))


@job
def latest_per_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.reduce_entity("payments", load(spark, base_dir, "payments"), ["trip_id", "payment_method"])


@job
def late_trips_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_trips_report(load(spark, base_dir, "trips"))


@job
def orphan_trips_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orphan_trips_report(
        _current_trips(spark, base_dir),
        load(spark, base_dir, "drivers"),
        load(spark, base_dir, "customers"),
        load(spark, base_dir, "vehicles"),
        load(spark, base_dir, "locations"),
    )


@job
def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_rows_report({name: load(spark, base_dir, name) for name in ENTITY_ORDER})


@job
def multi_payment_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.multi_payment_trips(silver.silver_table(spark, base_dir, "payments"))


@job
def silver_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.silver_data_tests(
        silver.silver_table(spark, base_dir, "trips"),
        silver.silver_table(spark, base_dir, "payments"),
        silver.silver_table(spark, base_dir, "customers"),
        silver.silver_table(spark, base_dir, "drivers"),
    )


@job
def trips_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divert landing trips that cannot be loaded into a quarantine table (written under the
    shared folder) and return that table; the passing rows feed the first load."""
    from farelake.sources.store import new_work_dir

    passing, quarantined = reports.split_quarantine(load(spark, base_dir, "trips"))
    out = new_work_dir(spark, "trips-quarantine")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    silver.trips_first_load(passing).write.mode("overwrite").parquet(f"{out}/silver_trips")
    return spark.read.parquet(f"{out}/quarantine")


@job
def same_time_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.same_time_conflicts(load(spark, base_dir, "trips"))


@job
def payment_amount_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_amount_mismatch(
        silver.silver_table(spark, base_dir, "payments"), _current_trips(spark, base_dir)
    )


@job
def approx_monthly_active_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_monthly_active_counts(_current_trips(spark, base_dir))


@job
def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles(_current_trips(spark, base_dir))


@job
def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_rfm(
        _current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "customers")
    )


@job
def trip_revenue_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.trip_revenue_as_of(
        silver.trips_incremental(load(spark, base_dir, "trips")),
        hist.history_table(spark, base_dir, "drivers"),
        hist.history_table(spark, base_dir, "customers"),
    )


@job
def payment_retry_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_retry_trips(silver.silver_table(spark, base_dir, "payments"))


@job
def driver_vehicle_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.driver_vehicle_history(
        _current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "drivers")
    )


@job
def unpaid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unpaid_trips(_current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "payments"))


@job
def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_restatement(load(spark, base_dir, "trips"))


@job
def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.customer_identity_groups(silver.silver_table(spark, base_dir, "customers"))


@job
def driver_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts.driver_shifts(_current_trips(spark, base_dir))


@job
def double_booked_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts.double_booked_trips(_current_trips(spark, base_dir))


@job
def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(_current_trips(spark, base_dir), silver.silver_table(spark, base_dir, "locations"))


@job
def active_users_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary of each month, then count all periods from the stored summaries."""
    stored = new_work_dir(spark, "monthly-activity")
    activity.monthly_activity(_current_trips(spark, base_dir)).write.partitionBy("month").parquet(stored)
    return activity.active_users_by_period(spark.read.parquet(stored))


@job
def fare_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return fares.fare_audit(_current_trips(spark, base_dir))


@job
def customer_return_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.customer_return_forecast(_current_trips(spark, base_dir))
