"""The whole refresh, landing files to marts, in dependency order.

1. Ingest all six landing entities into bronze (six streams, awaited together).
2. Silver: the daily guarded-upsert state of each dimension and the daily high-water-mark
   trips table.
3. History: type 2 versions of each silver table, snapshotted after every daily run.
4. Marts from silver trips and the open versions of the histories.

Every layer is written to shared storage and the next layer reads it back, so a lost
executor only recomputes within one layer and the marts never recompute the histories.
Tables within a layer are independent and are written as concurrent jobs.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans import history as hist
from farelake.plans import marts, silver
from farelake.plans.daily import Warehouse, in_parallel
from farelake.streaming import ingest
from farelake.session import job
from farelake.sources.store import VersionedTable
from farelake.tables import ENTITIES, ENTITY_ORDER, TRIPS


def _write_layer(layer: str, tables: dict[str, DataFrame], work_dir: str, parallelism: int) -> dict[tuple[str, str], DataFrame]:
    """Write the independent tables of one layer as concurrent Spark jobs and read them back; raise
    the first failure after all finished."""

    def write(name: str) -> DataFrame:
        # Two marts join silver trips by their id.
        key = TRIPS.key if (layer, name) == ("silver", "trips") else None
        table = VersionedTable(tables[name].sparkSession, f"{work_dir}/{layer}/{name}", key)
        table.commit(tables[name], 1)
        return table.read(1)

    return dict(zip([(layer, name) for name in tables], in_parallel(write, tables, max(1, parallelism))))


@job
def refresh_all(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    run_time: dt.datetime | Column | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Run the refresh and report every table it leaves: (layer, table_name, row_count).

    Layers run in order; the tables inside a layer do not depend on each other and are
    written as ``parallelism`` concurrent jobs.
    """
    lay = ingest.BronzeLayout(landing_dir, f"{work_dir}/bronze", f"{work_dir}/_checkpoints")
    ingest.ingest_entities(spark, lay, ENTITY_ORDER)
    bronze = {e: ingest.read_bronze(spark, lay, e) for e in ENTITY_ORDER}
    left = {("bronze", e): bronze[e] for e in ENTITY_ORDER}

    silver_tables = {
        e: silver.trips_incremental(bronze[e]) if e == "trips" else silver.silver_replay(e, bronze[e], run_time)
        for e in ENTITY_ORDER
    }
    left |= _write_layer("silver", silver_tables, work_dir, parallelism)

    history_tables = {
        e: hist.trips_history(bronze[e]) if e == "trips" else hist.dimension_history(e, bronze[e], run_time)
        for e in ENTITY_ORDER
    }
    left |= _write_layer("history", history_tables, work_dir, parallelism)

    def current(entity: str) -> DataFrame:
        # Payments are joined by trip, so those without an id of their own count too.
        key = "trip_id" if entity == "payments" else ENTITIES[entity].key
        return hist.open_versions(left["history", entity]).where(F.col(key).isNotNull())

    trips = left["silver", "trips"]
    mart_tables = {
        "trip_revenue": marts.trip_revenue(
            trips, current("drivers"), current("customers"), current("locations"), current("payments")
        ),
        "driver_performance": marts.driver_performance(trips, current("drivers")),
        "monthly_revenue": marts.monthly_revenue(trips, current("payments")),
        "customer_segments": marts.customer_segments(trips, current("customers")),
    }
    left |= _write_layer("mart", mart_tables, work_dir, parallelism)

    parts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for (layer, name), rows in left.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def refresh_again(spark: SparkSession, landing_dir: str, work_dir: str, run: int, run_time: dt.datetime | Column | None = None) -> DataFrame:
    """Refresh the tables under ``work_dir`` with what has landed since the run before.

    Landing files that an earlier run ingested aren't read again. Silver tables are upserted,
    histories extended, and the marts rebuilt from both. The first run creates everything. Returns
    the rows of every table after this run: ``run, layer, table_name, row_count``. Any step that
    fails ends the run with its error; running it again continues from the run before.
    """
    lay = ingest.BronzeLayout(landing_dir, f"{work_dir}/bronze", f"{work_dir}/_checkpoints")
    ingest.ingest_entities(spark, lay, ENTITY_ORDER)
    bronze = {e: ingest.read_bronze(spark, lay, e) for e in ENTITY_ORDER}
    store = Warehouse(spark, work_dir)
    loaded = store.load(bronze, run, run_time)
    store.add_snapshots(ENTITY_ORDER, run)

    trips = store.silver("trips").read(run)
    current = {e: store.history(e).pending.read(run) for e in ENTITY_ORDER}
    # Payments are joined by trip, so those without an id of their own count too.
    payments = hist.open_versions(store.history("payments").read()).where("trip_id is not null")
    built = {
        "trip_revenue": lambda: marts.trip_revenue(trips, current["drivers"], current["customers"], current["locations"], payments),
        "driver_performance": lambda: marts.driver_performance(trips, current["drivers"]),
        "monthly_revenue": lambda: marts.monthly_revenue(trips, payments),
        "customer_segments": lambda: marts.customer_segments(trips, current["customers"]),
    }
    mart = lambda name: VersionedTable(spark, f"{work_dir}/mart/{name}")
    rebuilt = in_parallel(lambda name: mart(name).commit_counted(built[name](), run), built)

    # This run wrote the silver tables and marts in full, and so knows their rows.
    written = [(run, "silver", e, rows) for e, rows in loaded.items()] + [(run, "mart", name, rows) for name, rows in zip(built, rebuilt)]
    tables = [("bronze", e, bronze[e]) for e in ENTITY_ORDER]
    tables += [("history", e, store.history(e).read()) for e in ENTITY_ORDER]
    counts = [
        rows.agg(F.count("*").alias("row_count")).select(F.lit(run).alias("run"), F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, rows in tables
    ]
    counts.append(spark.createDataFrame(written, "run int, layer string, table_name string, row_count long"))
    report = VersionedTable(spark, f"{work_dir}/reports")
    report.commit(functools.reduce(DataFrame.unionByName, counts), run)
    return report.read(run)
