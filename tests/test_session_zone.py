"""Jobs compute UTC calendar fields even when handed a session in another time zone."""

import os

from farelake.plans import jobs
from farelake.plans.sql import reference_sql
from tests.compare import as_counter, diff, duckdb_rows
from tests.conftest import data_dir


def test_job_forces_utc(spark):
    base = os.path.join(data_dir(), "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = jobs.hourly_demand_profile(spark, base).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, want = duckdb_rows(reference_sql()["hourly_demand_profile"], base)
    assert as_counter(got) == as_counter(want), diff(got, want)
