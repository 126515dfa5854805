"""Batch runs that continue from the tables which the last run stored.

Runs are numbered; a daily run takes the number of its day. Each run writes a version of its own, so
running it again starts from the run before and replaces that version. Histories are stored in two
parts, of which a run appends one and replaces the other (``SettlingTable``).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.replay import OPEN_END
from farelake.operators.upsert import high_water_filter, merge_rows
from farelake.plans.silver import PROCESS_TIME, silver_entity, trips_first_load
from farelake.sources.store import SettlingTable, VersionedTable
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME, ENTITIES, TRIPS, with_arrival_day

log = logging.getLogger(__name__)


def next_silver(
    entity: str, raw: DataFrame, stored: DataFrame | None, run_time: dt.datetime | Column | None = None
) -> DataFrame:
    """The silver table after one more run on ``raw``, all rows landed so far.

    Dimensions are upserted under the time guard. Trips newer than every stored one replace the
    stored trips with their ids. Without a stored table, the run creates it.
    """
    if entity != "trips":
        return silver_entity(entity, raw, stored, run_time)
    if stored is None:
        return trips_first_load(raw)
    newer = high_water_filter(raw, stored)
    # Which stored trips go is known from the ids alone, before the rows are reduced.
    kept = stored.join(newer.select(TRIPS.key).distinct(), TRIPS.key, "left_anti")
    return kept.unionByName(trips_first_load(newer))


def load_silver(
    entity: str, raw: DataFrame, table: VersionedTable, run: int, run_time: dt.datetime | Column | None = None
) -> int:
    """Create or update the stored silver table; returns and logs its row count."""
    before = table.latest_version(before=run)
    stored = None if before is None else table.read(before)
    rows = table.commit_counted(next_silver(entity, raw, stored, run_time), run)
    log.info("silver %s: %d rows after run %d", entity, rows, run)
    return rows


def silver_changes(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """What a run changed: ``rows_added``, ``rows_changed`` and ``row_count``, in one row.

    A changed row has a key that was stored before, and differs in any column but the run's clock.
    """
    rows = after.agg(F.count("*").alias("row_count"))
    if before is None:
        return rows.select(F.col("row_count").alias("rows_added"), F.lit(0).cast("long").alias("rows_changed"), "row_count")
    values = F.struct(*[c for c in after.columns if c not in (key, PROCESS_TIME)])
    pairs = before.select(key, values.alias("_old")).join(after.select(key, values.alias("_new")), key)
    changed = pairs.agg(F.count_if(~F.col("_old").eqNullSafe(F.col("_new"))).alias("rows_changed")).scalar()
    added = F.col("row_count") - before.agg(F.count("*")).scalar()
    return rows.select(added.alias("rows_added"), changed.alias("rows_changed"), "row_count")


def next_versions(current: DataFrame | None, state: DataFrame, key: str, run: int) -> tuple[DataFrame, DataFrame]:
    """One more snapshot of a silver table on its type 2 history: settled and open versions.

    ``current`` has the open versions so far. A key without one gets one. A state row with a later
    change time than its open version closes that version and opens the next. Rows without a key
    match nothing, so every snapshot adds them again; as nothing can close them, they are settled
    at once, like the versions that this snapshot closes.
    """
    end = F.lit(OPEN_END).cast("timestamp")
    # A snapshot opens at most one version of a key, so both name it. Rows without a key need a name.
    name = F.coalesce(F.concat(F.col(key).cast("string"), F.lit(f"/{run}")), F.expr("uuid()"))
    versions = {
        "scd_id": name, "updated_at": F.col(CHANGE_TIME), "valid_from": F.col(CHANGE_TIME), "valid_to": end,
        "opened_in_run": F.lit(run),
    }
    unkeyed = state.where(F.col(key).isNull()).withColumns(versions)
    keyed = state.where(F.col(key).isNotNull())
    if current is None:
        return unkeyed, keyed.withColumns(versions)
    until = keyed.select(key, F.col(CHANGE_TIME).alias("_until"))
    closed = current.join(until, key).where("_until > updated_at").withColumn("valid_to", F.col("_until")).drop("_until")
    pending = merge_rows(current, keyed.withColumns(versions), [key], F.col("_new_updated_at") > F.col("updated_at"))
    return closed.unionByName(unkeyed), pending


def add_snapshot(entity: str, state: DataFrame, history: SettlingTable, run: int) -> None:
    """Extend the stored history by a snapshot of the silver table. Versions that were closed
    before are neither read nor written."""
    history.commit(*next_versions(history.pending_before(run), state, ENTITIES[entity].key, run), run)


class Warehouse:
    """The stored silver tables and histories under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def silver(self, entity: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/silver/{entity}", ENTITIES[entity].key)

    def history(self, entity: str) -> SettlingTable:
        return SettlingTable(self.spark, f"{self.folder}/history/{entity}", ENTITIES[entity].key)

    def load(self, landed: dict[str, DataFrame], run: int, run_time: dt.datetime | Column | None = None) -> dict[str, int]:
        """Load the silver tables from all rows landed so far, as concurrent Spark jobs; returns
        their row counts."""
        return dict(zip(landed, in_parallel(lambda e: load_silver(e, landed[e], self.silver(e), run, run_time), landed)))

    def add_snapshots(self, entities: Iterable[str], run: int) -> None:
        """Snapshot the silver tables of ``run`` onto their histories, as concurrent Spark jobs."""
        in_parallel(lambda e: add_snapshot(e, self.silver(e).read(run), self.history(e), run), entities)

    def changes(self, entity: str, run: int) -> DataFrame:
        """``run, table_name`` and what the run changed in a silver table."""
        table = self.silver(entity)
        before = table.latest_version(before=run)
        report = silver_changes(None if before is None else table.read(before), table.read(run), ENTITIES[entity].key)
        return report.select(F.lit(run).alias("run"), F.lit(entity).alias("table_name"), "*")


def in_parallel(step: Callable[[str], object], names: Iterable[str], workers: int = 4) -> list:
    """Run a step for each name in threads of the driver, whose Spark jobs then share the cluster.
    Raises the first error after all have ended."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(step, name) for name in names]]


def run_day(
    spark: SparkSession, entity: str, raw: DataFrame, folder: str, day: str, run_time: dt.datetime | Column | None = None
) -> int:
    """Run one arrival day (``YYYY-MM-DD``) on the tables under ``folder``: load the silver
    table from all rows landed by then, then snapshot it. Returns the silver row count."""
    run, store = int(day.replace("-", "")), Warehouse(spark, folder)
    landed = with_arrival_day(raw).where(F.col(ARRIVAL_DAY) <= day).drop(ARRIVAL_DAY)
    rows = load_silver(entity, landed, store.silver(entity), run, run_time)
    add_snapshot(entity, store.silver(entity).read(run), store.history(entity), run)
    return rows
