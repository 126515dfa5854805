"""Customer identity groups against union-find; the demand forecast against a plain mean."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators.components import connected_components
from farelake.plans import jobs
from farelake.plans.identity import customer_identity_groups
from farelake.plans.silver import silver_table
from tests.conftest import data_dir


def union_find(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_groups(customers):
    """``customers``: id, phone digits, email."""
    first, links = {}, []
    for i, phone, email in customers:
        keys = [("phone", phone[-10:])] if phone and len(phone) >= 10 else []
        if email and email.strip(" "):
            keys.append(("email", email.strip(" ").lower()))
        links += [(i, first.setdefault(k, i)) for k in keys]
    groups = union_find(links, [c[0] for c in customers])
    size = {g: list(groups.values()).count(g) for g in set(groups.values())}
    return {i: (g, size[g]) for i, g in groups.items()}


def test_customer_groups_equal_union_find(spark):
    base = os.path.join(data_dir(), "odd")
    known = silver_table(spark, base, "customers").where("customer_id is not null").select("customer_id", "phone_number", "email").collect()
    found = {r["customer_id"]: (r["person_id"], r["accounts"]) for r in jobs.customer_identity_groups(spark, base).collect()}
    assert found == plain_groups([tuple(r) for r in known])


def test_shared_numbers_and_long_chains(spark):
    """Made-up accounts: one number shared by many, a chain of pairs, and contacts that link nothing."""
    rows = [(i, "15550001111", None) for i in range(100, 160)]
    for i in range(40):  # each account shares a number with the one before and an email with the next
        rows.append((999 - i, f"0555{(i + 1) // 2:07d}", f" Chain{i // 2}@x.org "))
    rows += [(1, "5550001111", "a@x.org"), (2, "123", " "), (3, "123", ""), (4, None, None), (None, "15550001111", "a@x.org")]
    customers = spark.createDataFrame(rows, "customer_id long, phone_number string, email string")
    found = {r["customer_id"]: (r["person_id"], r["accounts"]) for r in customer_identity_groups(customers).collect()}
    assert found == plain_groups([r for r in rows if r[0] is not None])
    assert found[160 - 1] == (1, 61) and found[999] == (960, 40)


def test_components_of_random_graphs(spark):
    random.seed(4)
    for nodes, count in ((60, 40), (60, 90), (5, 0)):
        links = [(random.randrange(nodes), random.randrange(nodes)) for _ in range(count)]
        found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
        want = union_find(links, range(nodes))
        linked = {n for a, b in links if a != b for n in (a, b)}
        assert {r["node"]: r["component"] for r in found} == {n: want[n] for n in linked}


def squared_errors(spark, base):
    rows = jobs.demand_forecast(spark, base).collect()
    cities = {r["pickup_city"] for r in rows}
    assert len(rows) == 31 * len(cities) and min(r["expected_trips"] for r in rows) >= 0
    trips = jobs.revenue_by_pickup_city(spark, base).where("trip_year = 2024 and trip_month = 11")
    november = {r["pickup_city"]: r["trips"] / 30 for r in trips.collect()}
    own = sum((r["expected_trips"] - r["actual_trips"]) ** 2 for r in rows)
    return own, sum((november.get(r["pickup_city"], 0) - r["actual_trips"]) ** 2 for r in rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_november(spark, dataset):
    own, november = squared_errors(spark, os.path.join(data_dir(), dataset))
    assert own < november


def made_up_trips(spark, per_day):
    """Trips of one city, ``per_day(date)`` on each day from September 2023 on."""
    days = [dt.date(2023, 9, 4) + dt.timedelta(i) for i in range(500)]
    counts = spark.createDataFrame([(d, per_day(d)) for d in days], "d date, n int")
    trips = counts.withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    return trips.select(F.col("d").cast("timestamp").alias("trip_start_time"), F.lit(7).cast("long").alias("pickup_location_id"))
