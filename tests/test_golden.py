"""Hand-worked cases for the cleansing rules, the change operators and the marts."""

import datetime as dt

import pytest

from farelake.functions import email_domain, full_name, online_payment_status, phone_digits, upper_text
from farelake.operators.latest import latest_per_key
from farelake.operators.upsert import guarded_upsert, high_water_filter, replace_by_key
from farelake.plans import marts


def one_col(spark, values, ddl="s STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_email_domain(spark):
    df = one_col(spark, ["ana@Ex.org", "a@b@c", "a@", "plain", None])
    assert [r[0] for r in df.select(email_domain("s")).collect()] == ["Ex.org", "b", "", None, None]


def test_phone_digits(spark):
    # Made-up phone numbers in the formats the landing files use.
    df = one_col(spark, ["+1 (555) 010-0001", "555.0100x7", "n/a", None, "５５５-0101"])
    assert [r[0] for r in df.select(phone_digits("s")).collect()] == [
        "15550100001", "55501007", "", None, "0101",
    ]


def test_full_name(spark):
    df = spark.createDataFrame([("Ana", "Ito"), ("Ana", None), (None, None), ("", "Ito")], "f STRING, l STRING")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ana Ito", "Ana", "", " Ito"]


def test_online_payment_status(spark):
    rows = [
        ("Card", "Success"), ("Card", "Failed"), ("Card", "Pending"), ("Card", "Refunded"),
        ("card", "Success"), (" Card", "Success"), ("Wallet", "Success"), (None, None),
    ]
    df = spark.createDataFrame(rows, "m STRING, s STRING")
    got = [r[0] for r in df.select(online_payment_status("m", "s")).collect()]
    assert got == ["online-success", "online-failed", "online-pending"] + ["offline"] * 5


def test_upper_make(spark):
    df = one_col(spark, ["Toyota", None, "škarda", "straße "])
    assert [r[0] for r in df.select(upper_text("s")).collect()] == ["TOYOTA", None, "ŠKARDA", "STRASSE "]


D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
KV = "k BIGINT, v STRING, ts TIMESTAMP"


def test_guarded_upsert_cases(spark):
    stored = spark.createDataFrame(
        [(1, "a", D2), (2, "a", D2), (3, "a", D2), (4, "a", D2), (5, "a", D2), (8, "a", D2), (9, "a", None)], KV
    )
    incoming = spark.createDataFrame(
        [(1, "b", D3), (2, "b", D2), (3, "b", D1), (4, "b", None), (6, "b", D3), (7, "b", D1), (8, None, D3),
         (9, "b", D3), (None, "n", D3)],
        KV,
    )
    got = {(r.k, r.v) for r in guarded_upsert(stored, incoming, ["k"], "ts").collect()}
    assert got == {(1, "b"), (2, "b"), (3, "a"), (4, "a"), (5, "a"), (6, "b"), (7, "b"), (8, None), (9, "a"),
                   (None, "n")}


def test_guarded_upsert_of_repeated_and_missing_keys(spark):
    stored = spark.createDataFrame([(1, "a", D1), (1, "c", D3), (None, "a", D1), (None, "a", D1)], KV)
    incoming = spark.createDataFrame([(1, "b", D2), (None, "n", None)], KV)
    got = sorted((r.k or 0, r.v) for r in guarded_upsert(stored, incoming, ["k"], "ts").collect())
    assert got == [(0, "a"), (0, "a"), (0, "n"), (1, "b"), (1, "c")]


def test_high_water_filter_and_replace(spark):
    stored = spark.createDataFrame([(1, "a", D2), (2, "a", D2)], KV)
    incoming = spark.createDataFrame([(1, "b", D3), (2, "b", D2), (7, "b", D1), (6, "b", D3)], KV)
    newer = high_water_filter(incoming, stored, "ts")
    got = {(r.k, r.v) for r in replace_by_key(stored, newer, ["k"]).collect()}
    assert got == {(1, "b"), (2, "a"), (6, "b")}
    empty = spark.createDataFrame([], KV)
    old = spark.createDataFrame([(1, "x", dt.datetime(1989, 12, 31))], KV)
    assert high_water_filter(old, empty, "ts").count() == 0


def test_latest_per_key_keeps_composite_parts_apart(spark):
    df = spark.createDataFrame([(1, "23", D1), (12, "3", D1), (1, "23", D3), (1, "23", None)],
                               "a BIGINT, b STRING, ts TIMESTAMP")
    got = latest_per_key(df, ["a", "b"], "ts", []).collect()
    assert sorted((r.a, r.b, r.ts) for r in got) == [(1, "23", D3), (12, "3", D1)]


@pytest.fixture(scope="module")
def mart_inputs(spark):
    def t(*parts):
        return dt.datetime(2024, *parts)

    trips = spark.createDataFrame(
        [
            (1, 1, 1, 1, t(1, 7, 10, 0, 50), t(1, 7, 10, 2, 10), 2.0, 10.0, D1),
            (2, 1, 1, 2, t(1, 31, 23, 50), t(2, 1, 0, 20), 0.0, 20.0, D1),
            (3, 2, 2, 1, t(3, 1, 8), t(3, 1, 8, 45), 8.0, 30.0, D1),
            (4, 9, 9, 1, t(3, 2, 9), t(3, 2, 9, 10), 8.0, 1.0, D1),
        ],
        "trip_id BIGINT, driver_id BIGINT, customer_id BIGINT, vehicle_id BIGINT, trip_start_time TIMESTAMP, "
        "trip_end_time TIMESTAMP, distance_km DOUBLE, fare_amount DOUBLE, last_updated_timestamp TIMESTAMP",
    )
    drivers = spark.createDataFrame(
        [(1, "Dee One", "Oslo", "1"), (2, "Dee Two", "Bergen", "2")],
        "driver_id BIGINT, full_name STRING, city STRING, phone_number STRING",
    )
    customers = spark.createDataFrame(
        [(1, "Cee One", "Oslo", "ex.org"), (2, "Cee Two", "Bergen", "ex.org")],
        "customer_id BIGINT, full_name STRING, city STRING, domain STRING",
    )
    locations = spark.createDataFrame([(1, "Oslo")], "location_id BIGINT, city STRING")
    payments = spark.createDataFrame(
        [(11, 1, "Card", "online-success"), (21, 2, "Card", "online-failed"), (22, 2, "Card", "online-success"),
         (31, 3, "Card", "online-success")],
        "payment_id BIGINT, trip_id BIGINT, payment_method STRING, online_payment_status STRING",
    )
    return trips, drivers, customers, locations, payments


def test_trip_revenue(mart_inputs):
    trips, drivers, customers, locations, payments = mart_inputs
    rows = marts.trip_revenue(trips, drivers, customers, locations, payments).collect()
    got = sorted((r.trip_id, r.pickup_city, r.revenue_per_km, r.trip_duration_minutes, r.day_of_week) for r in rows)
    assert got == [
        (1, "Oslo", 5.0, 1, 1),
        (2, None, None, 30, 4),
        (2, None, None, 30, 4),
        (3, "Oslo", 3.75, 45, 6),
        (4, "Oslo", 0.13, 10, 7),
    ]


def test_driver_performance(mart_inputs):
    trips, drivers, *_ = mart_inputs
    rows = marts.driver_performance(trips, drivers).collect()
    got = sorted(
        ((r.driver_id or 0), r.total_trips, r.total_earnings, r.earnings_per_km, r.earnings_rank, r.trips_rank,
         r.driver_tier)
        for r in rows
    )
    assert got == [
        (0, 1, 1.0, 0.13, 3, 2, "Bronze"),
        (1, 2, 30.0, 15.0, 1, 1, "Bronze"),
        (2, 1, 30.0, 3.75, 1, 2, "Bronze"),
    ]


def test_monthly_revenue(mart_inputs):
    trips, _, _, _, payments = mart_inputs
    rows = marts.monthly_revenue(trips, payments).collect()
    got = sorted(
        ((r.trip_month, r.payment_method or "", r.online_payment_status or "", r.total_trips, r.total_revenue,
          r.mom_revenue_growth_pct) for r in rows),
        key=str,
    )
    assert got == sorted(
        [
            (1, "Card", "online-failed", 1, 20.0, None),
            (1, "Card", "online-success", 2, 30.0, 50.0),
            (3, "Card", "online-success", 1, 30.0, 0.0),
            (3, "", "", 1, 1.0, None),
        ],
        key=str,
    )


def test_customer_segments(mart_inputs):
    trips, _, customers, *_ = mart_inputs
    rows = marts.customer_segments(trips, customers).collect()
    got = sorted(
        ((r.customer_id or 0), r.total_trips, r.total_spend, r.customer_lifetime_days, r.revenue_per_lifetime_day,
         r.customer_segment, r.spend_rank)
        for r in rows
    )
    assert got == [
        (0, 1, 1.0, 0, None, "New", 3),
        (1, 2, 30.0, 24, 1.25, "Occasional", 1),
        (2, 1, 30.0, 0, None, "New", 1),
    ]


def test_payment_success_rate(mart_inputs):
    trips, _, _, _, payments = mart_inputs
    rows = {r.trip_month: r for r in marts.payment_success_rate(trips, payments).collect()}
    assert (rows[1].online_payments, rows[1].offline_payments, rows[1].online_share_pct,
            rows[1].online_success_pct) == (3, 0, 100.0, 66.67)
    assert rows[3].online_payments == 1 and rows[3].online_success_pct == 100.0


def test_tier_and_segment_thresholds(spark):
    d = dt.datetime(2024, 5, 1)
    fares = [None, 999.99, 1000.0, 4999.99, 5000.0, 9999.99, 10000.0]
    trips = spark.createDataFrame(
        [(i, i, 1, 1, d, d, 1.0, f, d) for i, f in enumerate(fares)],
        "trip_id BIGINT, driver_id BIGINT, customer_id BIGINT, vehicle_id BIGINT, trip_start_time TIMESTAMP, "
        "trip_end_time TIMESTAMP, distance_km DOUBLE, fare_amount DOUBLE, last_updated_timestamp TIMESTAMP",
    )
    drivers = spark.createDataFrame([(i, "x", "c", "p") for i in range(len(fares))],
                                    "driver_id BIGINT, full_name STRING, city STRING, phone_number STRING")
    tiers = {r.driver_id: r.driver_tier for r in marts.driver_performance(trips, drivers).collect()}
    assert [tiers[i] for i in range(len(fares))] == [
        "Bronze", "Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]
