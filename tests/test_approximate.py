"""Sketch-based estimates stay within their stated error of the exact answers."""

import os

import pytest

from farelake.plans import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_dir

CURRENT = """
WITH ct AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY
  last_updated_timestamp DESC NULLS LAST, driver_id DESC NULLS LAST, customer_id DESC NULLS LAST,
  vehicle_id DESC NULLS LAST, pickup_location_id DESC NULLS LAST, dropoff_location_id DESC NULLS LAST,
  trip_start_time DESC NULLS LAST, trip_end_time DESC NULLS LAST, distance_km DESC NULLS LAST,
  fare_amount DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM trips WHERE trip_id IS NOT NULL)
  WHERE rn = 1)
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_count_estimates(spark, dataset):
    base = os.path.join(data_dir(), dataset)
    sql = CURRENT + """
      SELECT year(timezone('UTC', trip_start_time)) AS y, month(timezone('UTC', trip_start_time)) AS m,
             count(*) AS trips, count(DISTINCT driver_id) AS d, count(DISTINCT customer_id) AS c
      FROM ct WHERE trip_start_time IS NOT NULL GROUP BY ALL"""
    _, rows = duckdb_rows(sql, base)
    exact = {(r[0], r[1]): r[2:] for r in rows}
    got = jobs.approx_monthly_active_counts(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, d, c = exact[(r.trip_year, r.trip_month)]
        assert r.trips == trips
        for est, true in ((r.drivers_est, d), (r.customers_est, c)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fare_quantile_estimates(spark, dataset):
    base = os.path.join(data_dir(), dataset)
    sql = CURRENT + """
      SELECT year(timezone('UTC', trip_start_time)) AS y, month(timezone('UTC', trip_start_time)) AS m,
             list(fare_amount ORDER BY fare_amount) AS fares
      FROM ct WHERE trip_start_time IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL"""
    _, rows = duckdb_rows(sql, base)
    exact = {(r[0], r[1]): r[2] for r in rows}

    def quantile(values, q):
        n = len(values)
        for i, v in enumerate(values):
            if (i + 1) >= q * n:
                return v
        return values[-1]

    got = jobs.approx_fare_quantiles(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        fares = exact[(r.trip_year, r.trip_month)]
        assert r.fares == len(fares)
        for est, q in ((r.fare_p50, 0.5), (r.fare_p90, 0.9), (r.fare_p99, 0.99)):
            true = quantile(fares, q)
            assert abs(est - true) <= 0.05 * abs(true)
