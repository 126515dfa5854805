"""Expected fares are close and steady; the return forecast beats one share for all customers."""

import datetime as dt
import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from farelake.plans import jobs
from farelake.plans.fares import fare_audit
from farelake.plans.silver import current_trips, load
from tests.conftest import data_dir

DATASETS = ["odd", "sf0.001", "sf0.01"]


def trips_of(spark, dataset):
    return current_trips(load(spark, os.path.join(data_dir(), dataset), "trips"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_expected_fares_are_close(spark, dataset):
    rows = jobs.fare_audit(spark, os.path.join(data_dir(), dataset)).collect()
    usual = median(r["fare_amount"] for r in rows)
    off = median(abs(r["fare_amount"] - r["expected_fare"]) for r in rows)
    assert off <= median(abs(r["fare_amount"] - usual) for r in rows) / 4
    for r in rows:
        ratio = r["fare_amount"] / r["expected_fare"]
        assert r["expected_fare"] > 0 and r["suspect"] == (ratio > 2 or ratio < 0.5)


@pytest.mark.parametrize("wild", [1e12, -1e12, 0.0])
def test_one_wild_fare_moves_no_expectation(spark, wild):
    trips = trips_of(spark, "sf0.001")
    longest = trips.where("trip_end_time >= trip_start_time and fare_amount is not null").orderBy(F.desc("distance_km")).first()
    changed = trips.withColumn("fare_amount", F.when(F.col("trip_id") == longest["trip_id"], wild).otherwise(F.col("fare_amount")))
    before, after = ({r["trip_id"]: r["expected_fare"] for r in fare_audit(t).collect()} for t in (trips, changed))
    assert before.keys() == after.keys() and len(before) > 1000
    assert all(abs(after[i] - fare) <= 0.02 * fare for i, fare in before.items())


def test_few_trips(spark):
    """Made-up trips: none, one, equal ones, and free ones."""
    hour = (dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 1, 9))
    schema = "trip_id long, trip_start_time timestamp, trip_end_time timestamp, distance_km double, fare_amount double"
    for fares in ([], [30.0], [30.0] * 5, [0.0] * 3):
        rows = fare_audit(spark.createDataFrame([(i, *hour, 20.0, fare) for i, fare in enumerate(fares)], schema)).collect()
        assert [r["expected_fare"] for r in rows] == [max(fare, 0.01) for fare in fares]


@pytest.mark.parametrize("dataset", DATASETS)
def test_return_forecast_beats_one_share(spark, dataset):
    rows = jobs.customer_return_forecast(spark, os.path.join(data_dir(), dataset)).collect()
    rides = {}
    for r in trips_of(spark, dataset).where("customer_id is not null and trip_start_time is not null").collect():
        rides.setdefault(r["customer_id"], []).append(r["trip_start_time"])
    july, october, january = dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1)
    within = lambda times, a, b: any(a <= t < b for t in times)
    want = {c: (sum(t < october for t in times), within(times, october, january)) for c, times in rides.items() if min(times) < october}
    assert {r["customer_id"]: (r["trips_before"], r["returned"]) for r in rows} == want
    known = [times for times in rides.values() if min(times) < july]
    share = sum(within(times, july, october) for times in known) / len(known)
    error = lambda guess: sum((guess(r) - r["returned"]) ** 2 for r in rows)
    assert error(lambda r: r["return_probability"]) <= error(lambda r: share)
