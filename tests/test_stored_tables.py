"""Stored tables lie by their key, so what continues from them moves few rows."""

import pytest
from pyspark.sql import functions as F

from farelake.plans import backfill, daily, marts
from farelake.sources.store import VersionedTable, new_work_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def locations(spark, ids):
    row = F.struct(F.lit("Graz").alias("city"), F.lit("A").alias("zone"), F.lit("landing/locations/dt=2024-01-01/a.csv").alias("source_file"))
    return ids.select(F.col("id").alias("location_id"), row.alias("r"), F.timestamp_seconds("id").alias("last_updated_timestamp")).select("location_id", "r.*", "last_updated_timestamp")


def test_a_snapshot_of_stored_tables_shuffles_nothing(spark, no_broadcast):
    store = daily.Warehouse(spark, new_work_dir(spark, "t-buckets"))
    for run in (1, 2):
        store.load({"locations": locations(spark, spark.range(50 * run))}, run)
        store.add_snapshots(["locations"], run)
    parts = daily.next_versions(store.history("locations").pending_before(2), store.silver("locations").read(2), "location_id", 2)
    assert all("Exchange" not in plan(part) for part in parts)
    assert store.history("locations").read().count() == 100


def test_a_run_reads_each_stored_table_once_per_write(spark):
    store, landed = daily.Warehouse(spark, new_work_dir(spark, "t-reads")), locations(spark, spark.range(9)).checkpoint()
    assert store.load({"locations": landed}, 1) == {"locations": 9}
    store.add_snapshots(["locations"], 1)
    before, history = store.silver("locations").read(), store.history("locations").pending_before(2)
    assert plan(daily.next_silver("locations", landed, before)).count("FileScan") == 1
    settled, pending = daily.next_versions(history, before, "location_id", 2)
    # Settled rows also take the rows without a key, which lie in one bucket.
    assert (plan(settled).count("FileScan"), plan(pending).count("FileScan")) == (3, 2)


def test_a_commit_counts_its_rows(spark):
    rows = spark.range(20).selectExpr("nullif(id, 3) AS id", "id AS n")
    for key in ("id", None):
        table = VersionedTable(spark, new_work_dir(spark, "t-counted"), key)
        assert [table.commit_counted(some, 1) for some in (rows, rows.where("n < 5"), rows.where("false"))] == [20, 5, 0]
        assert table.read(1).count() == 0


def test_a_table_reads_the_same_without_its_buckets(spark):
    path, rows = new_work_dir(spark, "t-plain"), spark.range(20).selectExpr("nullif(id, 3) AS id", "id AS n")
    for version, some in enumerate((rows, rows.where("false"))):
        VersionedTable(spark, path, "id").commit(some, version)
        assert sorted(VersionedTable(spark, path, "id").read(version).select("n").collect()) == sorted(VersionedTable(spark, path).read(version).select("n").collect())
    VersionedTable(spark, path, "id").commit(rows, 1)  # the same version again
    assert VersionedTable(spark, path, "id").read().count() == 20


def test_full_history_moves_landed_rows_once(spark, no_broadcast):
    history = plan(backfill.full_history("locations", locations(spark, spark.range(50))))
    moved = [line for line in history.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 4, moved  # the rows, and of each month one narrow row three times


def test_trips_with_very_many_payments_keep_all_rows(spark):
    trips = spark.range(3).selectExpr("id AS trip_id", "id AS driver_id", "id AS customer_id", "id AS vehicle_id", "timestamp'2024-01-01' AS trip_start_time", "timestamp'2024-01-01' AS trip_end_time", "1.0D AS distance_km", "1.0D AS fare_amount")
    paid = spark.createDataFrame([(0, "Cash", "Offline", 2 * marts.REPEAT_CHUNK + 1), (0, "Card", "Offline", 2), (1, "Cash", "Offline", 1)], "trip_id long, payment_method string, online_payment_status string, versions long")
    people = spark.range(2).selectExpr("id AS driver_id", "id AS customer_id", "id AS location_id", "'x' AS full_name", "'y' AS city")
    found = {r["trip_id"]: r["count"] for r in marts.trip_revenue(trips, people, people, people, paid).groupBy("trip_id").count().collect()}
    assert found == {0: 2 * marts.REPEAT_CHUNK + 3, 1: 1, 2: 1}
