"""The marts' current dimension rows equal the open versions of the full history."""

import os

import pytest
from pyspark.sql import functions as F

from farelake.plans import history as hist
from farelake.plans import jobs
from farelake.plans.silver import load
from farelake.tables import ENTITIES
from tests.conftest import data_dir

CLOCK = "2030-01-01 00:00:00"


@pytest.mark.parametrize("entity", ["customers", "drivers", "locations", "payments", "vehicles"])
def test_current_dimension_is_open_history(spark, entity):
    base = os.path.join(data_dir(), "odd")
    raw = load(spark, base, entity)
    clock = F.lit(CLOCK).cast("timestamp")
    key = ENTITIES[entity].key
    full = hist.open_versions(hist.dimension_history(entity, raw, clock)).where(F.col(key).isNotNull())
    direct = hist.current_dimension(entity, raw, clock).select(*full.columns)
    assert full.exceptAll(direct).count() == 0
    assert direct.exceptAll(full).count() == 0


def test_marts_take_every_open_payment(spark):
    """Payments without an id count for their trip, once for each open version."""
    base = os.path.join(data_dir(), "odd")
    history = hist.open_versions(hist.history_table(spark, base, "payments"))
    columns = ["trip_id", "payment_method", "online_payment_status"]
    full = history.groupBy(*columns).agg(F.count("*").alias("versions"))
    direct = hist.open_payments(load(spark, base, "payments")).groupBy(*columns).agg(F.sum("versions").alias("versions"))
    assert full.exceptAll(direct).count() == 0 and direct.exceptAll(full).count() == 0

    trips = jobs.silver_trips_incremental(spark, base)
    paid = history.select(F.col("trip_id").alias("paid_trip"), "online_payment_status")
    plain = trips.join(paid, F.col("trip_id") == F.col("paid_trip"), "left").groupBy("trip_id", "online_payment_status").count()
    mart = jobs.trip_revenue(spark, base).groupBy("trip_id", "online_payment_status").count()
    assert plain.exceptAll(mart).count() == 0 and mart.exceptAll(plain).count() == 0
