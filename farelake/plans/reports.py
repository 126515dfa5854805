"""Analytics and data-quality reports over current trips and the silver tables.

"Current trips" are the latest version of every non-NULL trip id with all landing columns
(``farelake.plans.silver.current_trips``). Every function here is a pure function of
DataFrames; aggregation runs before any join where the grain allows, and heavy keys (one
customer account rides about a tenth of all trips) are handled by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import (
    cents,
    day_of_week,
    from_cents,
    hour_of_day,
    label_key,
    mean_cents,
    month_start,
    trip_month,
    trip_year,
)
from farelake.functions.cleanse import OFFLINE
from farelake.functions.money import percent_round
from farelake.operators.latest import best_row
from farelake.operators.upsert import DEFAULT_FLOOR
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME, ENTITIES, SOURCE_FILE, with_arrival_day

PAYMENT_BLOCK = 1_000_000  # payment ids ordered together where payments have no time


def _lookup(dim: DataFrame, key: str, value: str, alias: str, case: str = "upper") -> DataFrame:
    """Key and cleaned label of a dimension; NULL keys never match, so they are dropped
    before the join instead of piling into one partition."""
    return dim.where(F.col(key).isNotNull()).select(
        F.col(key).alias(f"_{alias}_k"), label_key(value, case).alias(alias)
    )


def _month_cols(ts: str = "trip_start_time") -> list[Column]:
    return [trip_year(ts).alias("trip_year"), trip_month(ts).alias("trip_month")]


def revenue_by_pickup_city(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly trips, revenue and distance by pickup city (``pickup_location_id`` matched to
    the silver location), city names compared trimmed and upper-cased."""
    loc = _lookup(locations, "location_id", "city", "pickup_city")
    j = trips.join(loc, trips["pickup_location_id"] == loc["_pickup_city_k"], "left")
    return j.groupBy("pickup_city", *_month_cols()).agg(
        F.count(F.lit(1)).alias("trips"),
        from_cents(F.sum(cents("fare_amount"))).alias("revenue"),
        mean_cents(F.sum(cents("fare_amount")), F.count("fare_amount")).alias("avg_fare"),
        from_cents(F.sum(cents("distance_km"))).alias("total_distance_km"),
    )


def vehicle_make_revenue(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips, distinct vehicles, revenue and mean distance per vehicle make."""
    veh = vehicles.where(F.col("vehicle_id").isNotNull()).select(
        F.col("vehicle_id").alias("_v_k"), F.trim(F.col("make")).alias("make")
    )
    j = trips.join(veh, trips["vehicle_id"] == veh["_v_k"], "left")
    return j.groupBy("make").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        from_cents(F.sum(cents("fare_amount"))).alias("revenue"),
        mean_cents(F.sum(cents("distance_km")), F.count("distance_km")).alias("avg_distance_km"),
    )


def email_domain_share(customers: DataFrame) -> DataFrame:
    """Share of silver customers per email domain (trimmed, lower-cased)."""
    total = customers.agg(F.count(F.lit(1))).scalar()
    g = customers.groupBy(label_key("domain", "lower").alias("domain")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return g.withColumn("share_pct", percent_round(F.col("customers"), total))


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration by weekday and hour of the start time."""
    t = trips.where(F.col("trip_start_time").isNotNull())
    ok = F.col("trip_end_time").isNotNull() & (F.col("trip_end_time") >= F.col("trip_start_time"))
    micros = F.unix_micros("trip_end_time") - F.unix_micros("trip_start_time")
    g = t.groupBy(
        day_of_week("trip_start_time").alias("day_of_week"), hour_of_day("trip_start_time").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents("fare_amount")).alias("_fare_c"),
        F.count("fare_amount").alias("_fare_n"),
        F.sum(F.when(ok, micros).cast("decimal(38,0)")).alias("_us"),
        F.count(F.when(ok, 1)).alias("_ok"),
    )
    # Hundredths of a minute, rounded once, half away from zero, in whole numbers.
    unit = F.col("_ok").cast("decimal(18,0)") * F.lit(60_000_000).cast("decimal(8,0)")
    doubled = F.abs(F.col("_us")).cast("decimal(30,0)") * 200 + unit
    hundredths = ((doubled - doubled % (unit * 2)) / (unit * 2)).cast("decimal(30,0)") * F.signum("_us")
    return g.select(
        "day_of_week",
        "hour_of_day",
        "trips",
        mean_cents(F.col("_fare_c"), F.col("_fare_n")).alias("avg_fare"),
        F.when(F.col("_ok") > 0, hundredths.cast("double") / 100).alias("avg_duration_minutes"),
    )


def customer_driver_pairs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Customer and driver pairs with at least ``min_trips`` current trips together."""
    t = trips.where(F.col("customer_id").isNotNull() & F.col("driver_id").isNotNull())
    g = t.groupBy("customer_id", "driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_start_time").alias("first_trip_start"),
        F.max("trip_start_time").alias("last_trip_start"),
        from_cents(F.sum(cents("fare_amount"))).alias("spend"),
    )
    return g.where(F.col("trips") >= min_trips)


def driver_monthly_earnings(trips: DataFrame) -> DataFrame:
    """Each driver's monthly trips and earnings with running earnings to date."""
    t = trips.where(F.col("driver_id").isNotNull() & F.col("trip_start_time").isNotNull())
    g = t.groupBy("driver_id", *_month_cols()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(cents("fare_amount")), F.lit(0)).alias("_c"),
    )
    # One row per driver and month: a driver's window is at most a few dozen rows.
    w = Window.partitionBy("driver_id").orderBy("trip_year", "trip_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.select(
        "driver_id",
        "trip_year",
        "trip_month",
        "trips",
        from_cents(F.col("_c")).alias("earnings"),
        from_cents(F.sum("_c").over(w)).alias("running_earnings"),
    )


def city_flow_matrix(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and mean distance between each pickup city and drop-off city."""
    pick = _lookup(locations, "location_id", "city", "pickup_city")
    drop = _lookup(locations, "location_id", "city", "dropoff_city")
    j = trips.join(pick, trips["pickup_location_id"] == pick["_pickup_city_k"], "left").join(
        drop, trips["dropoff_location_id"] == drop["_dropoff_city_k"], "left"
    )
    return j.groupBy("pickup_city", "dropoff_city").agg(
        F.count(F.lit(1)).alias("trips"),
        mean_cents(F.sum(cents("distance_km")), F.count("distance_km")).alias("avg_distance_km"),
    )


def customer_cohort_retention(trips: DataFrame) -> DataFrame:
    """Monthly cohorts by first trip and how many of each cohort ride in later months."""
    t = trips.where(F.col("customer_id").isNotNull() & F.col("trip_start_time").isNotNull())
    cohorts = t.groupBy("customer_id").agg(month_start(F.min("trip_start_time")).alias("cohort_month"))
    active = t.select("customer_id", month_start("trip_start_time").alias("_m")).distinct()
    j = active.join(cohorts, "customer_id")
    months = (F.year("_m") - F.year("cohort_month")) * 12 + (F.month("_m") - F.month("cohort_month"))
    g = j.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return g.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percent_round(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def payment_method_mix_by_city(payments: DataFrame, trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments and amounts per customer city and payment method (both trimmed, upper-cased)."""
    t = trips.select(F.col("trip_id").alias("_t_id"), F.col("customer_id").alias("_t_cust"))
    c = _lookup(customers, "customer_id", "city", "customer_city")
    j = payments.join(t, payments["trip_id"] == t["_t_id"], "left").join(
        c, F.col("_t_cust") == c["_customer_city_k"], "left"
    )
    return j.groupBy("customer_city", label_key("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("payments"),
        from_cents(F.sum(cents("amount"))).alias("amount"),
    )


def top_drivers_monthly(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest-earning drivers of every month, ties broken by driver id."""
    t = trips.where(F.col("driver_id").isNotNull() & F.col("trip_start_time").isNotNull())
    g = t.groupBy(*_month_cols(), "driver_id").agg(
        F.sum(cents("fare_amount")).alias("_c"), F.count(F.lit(1)).alias("trips")
    )
    # row_number() <= n lets Spark keep only the top rows per month before the shuffle.
    w = Window.partitionBy("trip_year", "trip_month").orderBy(
        F.col("_c").desc_nulls_last(), F.col("driver_id").asc()
    )
    ranked = g.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top_n)
    return ranked.select(
        "trip_year", "trip_month", "position", "driver_id", from_cents(F.col("_c")).alias("earnings"), "trips"
    )


def late_trips_report(raw_trips: DataFrame, floor: dt.datetime = DEFAULT_FLOOR) -> DataFrame:
    """Trip rows that a daily high-water-mark load never takes: rows arriving after the first
    day whose change time is NULL or not above the greatest time of earlier arrivals."""
    rows = with_arrival_day(raw_trips)
    per_day = rows.where(F.col(ARRIVAL_DAY).isNotNull()).groupBy(ARRIVAL_DAY).agg(
        F.max(CHANGE_TIME).alias("_m")
    )
    ordered = Window.orderBy(ARRIVAL_DAY)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select(
        ARRIVAL_DAY,
        F.row_number().over(ordered).alias("_run"),
        # Without a time on the first day the mark starts at the floor; it only ever rises.
        F.when(F.first("_m").over(earlier).isNotNull(), F.max("_m").over(earlier))
        .otherwise(F.greatest(F.max("_m").over(earlier), F.lit(floor).cast("timestamp")))
        .alias("high_water_mark"),
    )
    # One row per arrival day: bounded by the calendar, safe to broadcast.
    j = rows.join(F.broadcast(marks), ARRIVAL_DAY)
    late = (F.col("_run") > 1) & (
        F.col(CHANGE_TIME).isNull() | (F.col(CHANGE_TIME) <= F.col("high_water_mark"))
    )
    return j.where(late).select("trip_id", CHANGE_TIME, SOURCE_FILE, "high_water_mark")


def orphan_trips_report(
    trips: DataFrame, drivers: DataFrame, customers: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Current trips whose driver, customer, vehicle or pickup place has no row at all."""
    out = trips.select("trip_id", "driver_id", "customer_id", "vehicle_id", "pickup_location_id")
    checks = [
        ("missing_driver", "driver_id", drivers, "driver_id"),
        ("missing_customer", "customer_id", customers, "customer_id"),
        ("missing_vehicle", "vehicle_id", vehicles, "vehicle_id"),
        ("missing_pickup_location", "pickup_location_id", locations, "location_id"),
    ]
    for flag, col, dim, dim_key in checks:
        known = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias(f"_{flag}")).distinct()
        known = known.withColumn(f"_{flag}_hit", F.lit(True))
        out = out.join(known, out[col] == known[f"_{flag}"], "left").withColumn(
            flag, F.col(col).isNotNull() & F.col(f"_{flag}_hit").isNull()
        ).drop(f"_{flag}", f"_{flag}_hit")
    any_flag = F.col(checks[0][0])
    for flag, *_ in checks[1:]:
        any_flag = any_flag | F.col(flag)
    return out.where(any_flag).select("trip_id", *[c[0] for c in checks])


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows and keys in each landing table, before any deduplication.

    One grouping per table by every column but ``source_file`` (NULL equal to NULL) gives
    all five figures: its groups are the distinct rows without the file, the distinct files
    inside each group add up to the distinct rows, and its counts add up to the total.
    """
    parts = []
    for name, df in tables.items():
        key = ENTITIES[name].key if name in ENTITIES else df.columns[0]
        g = df.groupBy(*[c for c in df.columns if c != SOURCE_FILE]).agg(
            F.count(F.lit(1)).alias("_rows"),
            (F.countDistinct(SOURCE_FILE) + F.max(F.when(F.col(SOURCE_FILE).isNull(), 1).otherwise(0))).alias(
                "_files"
            ),
        )
        parts.append(
            g.agg(
                F.sum("_rows").alias("total_rows"),
                F.sum("_files").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_rows_without_file"),
                F.countDistinct(key).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        *[F.col(c).cast("long").alias(c) for c in
          ["total_rows", "distinct_rows", "distinct_rows_without_file", "distinct_keys", "null_keys"]],
    )


def multi_payment_trips(payments: DataFrame) -> DataFrame:
    """Trips with more than one current payment, which revenue marts count more than once."""
    g = payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("payment_status") == "Success", 1)).alias("successful"),
        F.count(F.when(F.col("online_payment_status") != OFFLINE, 1)).alias("online"),
        from_cents(F.sum(cents("amount"))).alias("total_amount"),
    )
    return g.where(F.col("payments") > 1)


def silver_data_tests(
    trips: DataFrame, payments: DataFrame, customers: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Data tests on the first-load silver tables: failing rows per test."""

    def failures(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")

    def missing(rows: DataFrame, col: str, dim: DataFrame, dim_key: str) -> DataFrame:
        known = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("_k")).distinct()
        return rows.where(F.col(col).isNotNull()).join(known, F.col(col) == known["_k"], "left_anti")

    dup_ids = trips.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
    tests = [
        failures("trips_trip_id_not_null", trips.where(F.col("trip_id").isNull())),
        dup_ids.where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")).select(
            F.lit("trips_trip_id_unique").alias("test_name"), "failures"
        ),
        failures("trips_driver_id_exists", missing(trips, "driver_id", drivers, "driver_id")),
        failures("trips_customer_id_exists", missing(trips, "customer_id", customers, "customer_id")),
        failures("payments_trip_id_exists", missing(payments, "trip_id", trips, "trip_id")),
        failures("trips_fare_not_negative", trips.where(F.col("fare_amount") < 0)),
        failures("trips_end_not_before_start", trips.where(F.col("trip_end_time") < F.col("trip_start_time"))),
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out.unionByName(t)
    return out.select("test_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


# Quarantine rules, checked in order; the first that applies is the reason.
QUARANTINE_RULES: list[tuple[str, str]] = [
    ("null_trip_id", "trip_id IS NULL"),
    ("null_update_time", "last_updated_timestamp IS NULL"),
    ("null_start_time", "trip_start_time IS NULL"),
    ("end_before_start", "trip_end_time < trip_start_time"),
    ("negative_distance", "distance_km < 0"),
    ("negative_fare", "fare_amount < 0"),
]


def quarantine_reason() -> Column:
    reason = None
    for name, rule in QUARANTINE_RULES:
        cond = F.expr(rule)
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
    return reason


def split_quarantine(raw_trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass to the load, quarantined rows with their reason)."""
    tagged = raw_trips.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def same_time_conflicts(raw_trips: DataFrame) -> DataFrame:
    """Trips whose latest change time carries more than one distinct version."""
    t = raw_trips.where(F.col("trip_id").isNotNull() & F.col(CHANGE_TIME).isNotNull())
    # Aggregations (partial before the shuffle) and a semi join instead of a per-key window,
    # so a trip id with a huge number of rows is never held by one task.
    latest = t.groupBy("trip_id").agg(F.max(CHANGE_TIME).alias("_max"))
    at_max = t.join(
        latest,
        (t["trip_id"] == latest["trip_id"]) & (t[CHANGE_TIME] == latest["_max"]),
        "left_semi",
    )
    versions = at_max.drop(SOURCE_FILE).distinct()
    g = versions.groupBy("trip_id", CHANGE_TIME).agg(F.count(F.lit(1)).alias("versions"))
    return g.where(F.col("versions") > 1)


def payment_amount_mismatch(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Successful payments whose amount differs from the current fare of their trip."""
    p = payments.where(F.col("payment_status") == "Success").select("payment_id", "trip_id", "amount")
    t = trips.select(F.col("trip_id").alias("_t_id"), "fare_amount")
    j = p.join(t, p["trip_id"] == t["_t_id"]).where(
        F.col("amount").isNotNull() & F.col("fare_amount").isNotNull()
    )
    diff = cents("amount") - cents("fare_amount")
    return j.where(diff != 0).select(
        "payment_id", "trip_id", "amount", "fare_amount", from_cents(diff).alias("difference")
    )


def approx_monthly_active_counts(trips: DataFrame, lg_k: int = 15) -> DataFrame:
    """Exact monthly trips next to mergeable HLL estimates of distinct drivers and
    customers (exact at small counts, about 0.6% standard error at ``lg_k`` 15)."""
    t = trips.where(F.col("trip_start_time").isNotNull())
    return t.groupBy(*_month_cols()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).cast("double").alias("drivers_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_est"),
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly median, 90th and 99th percentile fare from mergeable quantile sketches."""
    t = trips.where(F.col("trip_start_time").isNotNull() & F.col("fare_amount").isNotNull())
    g = t.groupBy(*_month_cols()).agg(
        F.count(F.lit(1)).alias("fares"),
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "trip_year",
        "trip_month",
        "fares",
        F.col("_q")[0].alias("fare_p50"),
        F.col("_q")[1].alias("fare_p90"),
        F.col("_q")[2].alias("fare_p99"),
    )


# RFM segments, first match wins: (name, minimum recency, frequency and monetary scores).
RFM_SEGMENTS = [
    ("Champions", 4, 4, 4),
    ("Loyal", 3, 4, 3),
    ("Big Spenders", 1, 1, 5),
    ("Promising", 3, 2, 2),
    ("At Risk", 1, 3, 3),
    ("Recent", 4, 1, 1),
]
RFM_DEFAULT = "Hibernating"


def customer_rfm(trips: DataFrame, customers: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5, by quintile) and an RFM segment per
    customer. Recency is days from the last trip to ``as_of`` (default: the latest trip
    start in the data). Quintile cut points come from approximate percentiles, so scoring
    needs no global sort."""
    t = trips.where(F.col("customer_id").isNotNull() & F.col("trip_start_time").isNotNull())
    if as_of is None:
        as_of = t.agg(F.max("trip_start_time")).scalar()
    g = t.groupBy("customer_id").agg(
        F.datediff(F.to_date(as_of), F.to_date(F.max("trip_start_time"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(cents("fare_amount")), F.lit(0)).alias("_m"),
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = g.agg(
        F.percentile_approx("recency_days", probs, 10000).alias("r"),
        F.percentile_approx("frequency", probs, 10000).alias("f"),
        F.percentile_approx("_m", probs, 10000).alias("m"),
    ).first()

    def score(col: str, bounds, higher_is_better: bool = True) -> Column:
        arr = F.array(*[F.lit(b) for b in bounds])
        above = F.size(F.filter(arr, lambda x: x < F.col(col)))
        return (above + 1 if higher_is_better else F.lit(5) - above).cast("int")

    scored = g.select(
        "customer_id",
        "recency_days",
        "frequency",
        from_cents(F.col("_m")).alias("monetary"),
        score("recency_days", cuts["r"], higher_is_better=False).alias("r_score"),
        score("frequency", cuts["f"]).alias("f_score"),
        score("_m", cuts["m"]).alias("m_score"),
    )
    segment = None
    for name, r, f, m in RFM_SEGMENTS:
        cond = (F.col("r_score") >= r) & (F.col("f_score") >= f) & (F.col("m_score") >= m)
        segment = F.when(cond, name) if segment is None else segment.when(cond, name)
    c = customers.select(F.col("customer_id").alias("_c_id"), F.col("full_name").alias("customer_name"))
    j = scored.join(c, scored["customer_id"] == c["_c_id"], "left")
    return j.select(
        "customer_id",
        "customer_name",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_cell"),
        segment.otherwise(RFM_DEFAULT).alias("rfm_segment"),
    )


def payment_retry_trips(payments: DataFrame) -> DataFrame:
    """Failed card payments followed by another payment for the same trip: the failed
    attempt, the next payment by change time (then payment id) and the minutes between.

    A trip id may hold a large share of all payments, so its payments are ordered per day
    (without a time: per block of payment ids). Only the first and last payment of each such
    part meet in a window over the whole trip, to find what follows a part's last payment.
    """
    in_order = [F.col(CHANGE_TIME).asc_nulls_last(), F.col("payment_id").asc_nulls_last()]
    later = F.struct("payment_id", "payment_method", "payment_status", CHANGE_TIME)
    part = Window.partitionBy("trip_id", "_day", "_block").orderBy(*in_order)
    parts = (
        payments.where(F.col("trip_id").isNotNull())
        .select("trip_id", "payment_id", "payment_method", "payment_status", CHANGE_TIME)
        .withColumn("_day", F.to_date(CHANGE_TIME))
        .withColumn("_block", F.when(F.col("_day").isNull(), F.floor(F.col("payment_id") / PAYMENT_BLOCK)))
        .withColumns({"_next": F.lead(later).over(part), "_first": F.row_number().over(part) == 1})
    )
    last = F.col("_next").isNull()
    edges = parts.where(last | F.col("_first")).withColumn(
        "_after", F.lead(later).over(Window.partitionBy("trip_id").orderBy(*in_order))
    )
    followed = parts.where(~last).unionByName(edges.where(last).withColumn("_next", F.col("_after")).drop("_after"))
    failed = (F.col("payment_method") == "Card") & (F.col("payment_status") == "Failed")
    return followed.where(failed & F.col("_next.payment_id").isNotNull()).select(
        "trip_id",
        F.col("payment_id").alias("failed_payment_id"),
        F.col(CHANGE_TIME).alias("failed_at"),
        F.col("_next.payment_id").alias("retry_payment_id"),
        F.col("_next.payment_method").alias("retry_method"),
        F.col("_next.payment_status").alias("retry_status"),
        F.col(f"_next.{CHANGE_TIME}").alias("retry_at"),
        F.timestamp_diff("MINUTE", F.col(CHANGE_TIME), F.col(f"_next.{CHANGE_TIME}")).alias("minutes_to_retry"),
    )


def driver_vehicle_history(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and vehicle seen in current trips: trips, first and last trip start, and
    whether it is the vehicle on the driver's silver record."""
    t = trips.where(F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull())
    g = t.groupBy("driver_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_start_time").alias("first_trip_start"),
        F.max("trip_start_time").alias("last_trip_start"),
    )
    d = drivers.where(F.col("driver_id").isNotNull()).select(
        F.col("driver_id").alias("_d_id"), F.col("vehicle_id").alias("_d_vehicle")
    )
    j = g.join(d, g["driver_id"] == d["_d_id"], "left")
    return j.select(
        "driver_id",
        "vehicle_id",
        "trips",
        "first_trip_start",
        "last_trip_start",
        F.coalesce(F.col("_d_vehicle") == F.col("vehicle_id"), F.lit(False)).alias("registered_vehicle"),
    )


def unpaid_trips(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips with a fare that no successful payment covers, how many payments were tried, and the
    status of the last one."""
    last = F.max(F.struct(CHANGE_TIME, "payment_id", "payment_status"))  # NULLs are lowest
    tried = payments.where("trip_id is not null").groupBy("trip_id").agg(
        F.count("*").alias("payments_tried"), last["payment_status"].alias("last_status"),
        F.max(F.coalesce(F.col("payment_status") == "Success", F.lit(False))).alias("_paid"),
    )
    owed = trips.where("fare_amount > 0").select("trip_id", "customer_id", "trip_start_time", "fare_amount")
    unpaid = owed.join(tried, "trip_id", "left").where(~F.coalesce("_paid", F.lit(False)))
    return unpaid.withColumn("payments_tried", F.coalesce("payments_tried", F.lit(0))).drop("_paid")


def revenue_restatement(raw_trips: DataFrame) -> DataFrame:
    """Trips and revenue of every month as known at each month-end close, and the change since the
    close before.

    Each trip's best version is followed over the months in which rows of it arrived. Where it
    changes, the old values leave the books and the new ones enter them, so a close is the sum of
    all entries up to it.
    """
    ties = ENTITIES["trips"].tie_columns()
    arrived = with_arrival_day(raw_trips).withColumn("close_month", month_start(ARRIVAL_DAY)).where("close_month is not null")
    keyed = arrived.where("trip_id is not null")
    best = keyed.groupBy("trip_id", "close_month").agg(F.max(best_row(CHANGE_TIME, ties)).alias("best"))
    by_trip = Window.partitionBy("trip_id").orderBy("close_month")
    known = best.withColumn("new", F.max("best").over(by_trip)).withColumn("old", F.lag("new").over(by_trip))
    known = known.where(~F.col("new").eqNullSafe(F.col("old")))
    entry = lambda side, sign: F.struct(
        month_start(F.col(f"{side}.trip_start_time")).alias("trip_month"),
        F.lit(sign).alias("trips"), (F.coalesce(cents(F.col(f"{side}.fare_amount")), F.lit(0)) * sign).alias("revenue"),
    )
    entries = known.select("close_month", F.explode(F.array(entry("new", 1), entry("old", -1))).alias("e")).select("close_month", "e.*")
    entries = entries.where("trip_month is not null").groupBy("close_month", "trip_month").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))

    last = arrived.agg(F.max("close_month")).scalar()
    closes = F.sequence(F.col("close_month"), last, F.expr("INTERVAL 1 MONTH")).cast("array<date>")
    books = entries.select(F.explode(closes).alias("close_month"), "trip_month", "trips", "revenue")
    books = books.groupBy("close_month", "trip_month").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")).where("trips > 0")
    by_month = Window.partitionBy("trip_month").orderBy("close_month")
    previous = F.when(F.lag("close_month").over(by_month) == F.add_months("close_month", -1), F.lag("revenue").over(by_month))
    return books.withColumn("before", previous).select(
        "close_month", "trip_month", "trips", from_cents(F.col("revenue")).alias("revenue"), from_cents(F.col("revenue") - F.col("before")).alias("revenue_change")
    )
