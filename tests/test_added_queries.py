"""As-of trip revenue and payment retries against direct Python computations."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farelake.plans import history as hist
from farelake.plans import jobs, reports, silver
from farelake.plans.silver import load
from tests.conftest import data_dir

BASE = "odd"


def _versions(history, key):
    out = {}
    for r in history.where(F.col(key).isNotNull() & F.col("valid_from").isNotNull()).collect():
        out.setdefault(r[key], []).append(r)
    return out


def _match(versions, key_value, at):
    if key_value is None or at is None:
        return None
    hits = [v for v in versions.get(key_value, []) if v.valid_from <= at < v.valid_to]
    assert len(hits) <= 1
    return hits[0] if hits else None


def test_trip_revenue_as_of_matches_interval_lookup(spark):
    base = os.path.join(data_dir(), BASE)
    trips = silver.trips_incremental(load(spark, base, "trips"))
    drivers = hist.history_table(spark, base, "drivers")
    customers = hist.history_table(spark, base, "customers")
    got = {r.trip_id: r for r in jobs.trip_revenue_as_of(spark, base).where(F.col("trip_id").isNotNull()).collect()}
    dv, cv = _versions(drivers, "driver_id"), _versions(customers, "customer_id")
    rows = trips.where(F.col("trip_id").isNotNull()).collect()
    assert len(got) == len(rows)
    for t in rows:
        d = _match(dv, t.driver_id, t.trip_start_time)
        c = _match(cv, t.customer_id, t.trip_start_time)
        g = got[t.trip_id]
        assert g.driver_name == (d.full_name if d else None)
        assert g.driver_valid_from == (d.valid_from if d else None)
        assert g.customer_city == (c.city if c else None)
        assert g.customer_valid_from == (c.valid_from if c else None)


def test_payment_retry_trips_match_ordered_pairs(spark):
    base = os.path.join(data_dir(), BASE)
    payments = silver.silver_table(spark, base, "payments").collect()
    by_trip = {}
    for p in payments:
        if p.trip_id is not None:
            by_trip.setdefault(p.trip_id, []).append(p)
    far = dt.datetime(9999, 1, 1)
    want = set()
    for trip, ps in by_trip.items():
        ps.sort(key=lambda p: (p.last_updated_timestamp or far, p.last_updated_timestamp is None,
                               p.payment_id if p.payment_id is not None else 2**62))
        for a, b in zip(ps, ps[1:]):
            if a.payment_method == "Card" and a.payment_status == "Failed" and b.payment_id is not None:
                want.add((trip, a.payment_id, b.payment_id))
    got = {(r.trip_id, r.failed_payment_id, r.retry_payment_id)
           for r in reports.payment_retry_trips(silver.silver_table(spark, base, "payments")).collect()}
    assert got == want
