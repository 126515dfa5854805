"""Full histories don't depend on how rows are spread over runs, and keep what the latest tie gives."""

import os

import pytest
from pyspark.sql import functions as F

from farelake.operators.latest import latest_per_key
from farelake.plans import jobs
from farelake.plans.backfill import full_history
from farelake.plans.silver import load, silver_entity
from farelake.tables import CHANGE_TIME, arrival_day
from tests.compare import as_counter
from tests.conftest import data_dir


def odd(spark, entity):
    return load(spark, os.path.join(data_dir(), "odd"), entity)


@pytest.mark.parametrize("entity", ["customers", "payments", "trips"])
def test_runs_in_any_order_give_one_history(spark, entity):
    """Also with the later rows first, so that most versions arrive between stored ones."""
    rows = odd(spark, entity)
    early = arrival_day() < "2024-03-01"
    plain = [c for c in full_history(entity, rows).columns if c != "process_timestamp"]
    once = as_counter(full_history(entity, rows).select(plain).drop("landed").collect())
    for first, second in ((early, ~early), (~early, early)):
        stored = full_history(entity, rows.where(first))
        merged = full_history(entity, rows.where(second), stored)
        assert as_counter(merged.select(plain).drop("landed").collect()) == once


def test_last_versions_carry_the_silver_values(spark):
    rows = odd(spark, "customers").where(F.col("customer_id").isNotNull() & F.col(CHANGE_TIME).isNotNull())
    silver = silver_entity("customers", rows).drop("process_timestamp")
    last = full_history("customers", rows).where("valid_to > '9999-01-01'").select(silver.columns)
    assert as_counter(last.collect()) == as_counter(silver.collect())
    assert latest_per_key(rows, ["customer_id"]).count() == last.count()


def test_intervals_leave_no_gap(spark):
    found = {}
    for r in jobs.history_backfill(spark, os.path.join(data_dir(), "odd")).collect():
        found.setdefault((r["table_name"], r["record_key"]), []).append((r["valid_from"], r["valid_to"]))
    for spans in found.values():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1].year == 9999


def test_empty_tables(spark):
    assert full_history("vehicles", odd(spark, "vehicles").where("false")).count() == 0
