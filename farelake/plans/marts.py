"""Gold marts: trip revenue fact, driver performance, monthly revenue, customer segments and
payment success rate. Each is a pure function of the silver trips and the current rows of
the dimension histories, rebuilt in full on every run.

Money is summed and divided in whole cents (``farelake.functions.money``), so every rounded
figure is exact. Aggregation always happens before the dimension join, which keeps the join
one row per driver or customer even when one account rides a large share of all trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import (
    cents,
    day_of_week,
    from_cents,
    mean_cents,
    minutes_between,
    ratio_round,
    trip_date,
    trip_month,
    trip_year,
)
from farelake.functions.cleanse import OFFLINE, ONLINE_STATUSES
from farelake.functions.money import percent_round
from farelake.operators.rank import global_rank, global_ranks

# Driver tiers by total earnings (lower bounds), highest first.
DRIVER_TIERS = [("Platinum", 10000), ("Gold", 5000), ("Silver", 1000)]
DEFAULT_TIER = "Bronze"
# Customer segments, first match wins: (name, minimum trips, minimum spend or None).
CUSTOMER_SEGMENTS = [("VIP", 20, 500), ("Loyal", 10, 200), ("Regular", 5, None), ("Occasional", 2, None)]
DEFAULT_SEGMENT = "New"
# Copies of a trip that one task makes.
REPEAT_CHUNK = 1000


def trip_revenue(
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    payments: DataFrame,
    location_key: str = "vehicle_id",
) -> DataFrame:
    """Trip revenue fact: one row per trip and matching current payment (or one row with NULL
    payment fields). ``location_key`` names the trip column matched to ``location_id``;
    it defaults to ``vehicle_id``, as the original mart defined it."""
    d = drivers.select(F.col("driver_id").alias("_d_id"), F.col("full_name").alias("driver_name"))
    c = customers.select(
        F.col("customer_id").alias("_c_id"),
        F.col("full_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
    )
    loc = locations.select(F.col("location_id").alias("_l_id"), F.col("city").alias("pickup_city"))

    def described(t: DataFrame) -> DataFrame:
        return (
            t.join(d, F.col("driver_id") == d["_d_id"], "left")
            .join(c, F.col("customer_id") == c["_c_id"], "left")
            .join(loc, F.col(location_key) == loc["_l_id"], "left")
        )

    # Payments come first, while trips still lie by trip id, and are multiplied last. The few trips
    # with very many go a way of their own, where their copies are dealt out.
    per_trip = payments_per_trip(payments)
    usual = described(_add_payments(trips, per_trip)).where(F.col("versions") <= REPEAT_CHUNK)
    crowded = F.broadcast(per_trip.where(F.col("versions") > REPEAT_CHUNK))
    crowded = described(trips.join(crowded, trips["trip_id"].eqNullSafe(crowded["_p_trip"])).drop("_p_trip"))
    one = F.lit(1).cast("long")
    usual = usual.withColumn("_copy", F.explode(F.sequence(one, "versions"))).drop("versions", "_copy")
    joined = usual.unionByName(repeat_rows(crowded, "versions"))
    start = F.col("trip_start_time")
    return joined.select(
        "trip_id",
        "trip_start_time",
        "trip_end_time",
        "driver_name",
        "customer_name",
        "customer_city",
        "pickup_city",
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        "online_payment_status",
        ratio_round(cents("fare_amount"), cents("distance_km")).alias("revenue_per_km"),
        minutes_between("trip_start_time", "trip_end_time").cast("long").alias("trip_duration_minutes"),
        trip_date(start).alias("trip_date"),
        trip_month(start).alias("trip_month"),
        trip_year(start).alias("trip_year"),
        day_of_week(start).alias("day_of_week"),
    )


def _weighted_count(condition: Column, times: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, times)), F.lit(0).cast("long"))


def _money_aggs(prefix: str, col: str, times: Column | None = None) -> list:
    """Sum in cents and count of a column; each row counts ``times`` times."""
    if times is None:
        return [F.sum(cents(col)).alias(f"_{prefix}_c"), F.count(col).alias(f"_{prefix}_n")]
    return [
        F.sum(cents(col) * times).alias(f"_{prefix}_c"),
        _weighted_count(F.col(col).isNotNull(), times).alias(f"_{prefix}_n"),
    ]


def driver_performance(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver id seen in trips (NULL one group): totals, means, first and last trip
    dates, ranks by earnings and by trips, and a tier from earnings."""
    g = trips.groupBy("driver_id").agg(
        F.count("trip_id").alias("total_trips"),
        *_money_aggs("fare", "fare_amount"),
        *_money_aggs("dist", "distance_km"),
        F.min(trip_date("trip_start_time")).alias("first_trip_date"),
        F.max(trip_date("trip_start_time")).alias("last_trip_date"),
    )
    g = global_ranks(g, [("_fare_c", "earnings_rank"), ("total_trips", "trips_rank")])
    d = drivers.select(
        F.col("driver_id").alias("_d_id"),
        F.col("full_name").alias("driver_name"),
        F.col("city").alias("driver_city"),
        "phone_number",
    )
    j = g.join(d, g["driver_id"] == d["_d_id"], "left")
    tier = None
    for name, bound in DRIVER_TIERS:
        cond = F.col("_fare_c") >= bound * 100
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
    return j.select(
        F.col("_d_id").alias("driver_id"),
        "driver_name",
        "driver_city",
        "phone_number",
        "total_trips",
        from_cents(F.col("_fare_c")).alias("total_earnings"),
        mean_cents(F.col("_fare_c"), F.col("_fare_n")).alias("avg_fare_per_trip"),
        from_cents(F.col("_dist_c")).alias("total_distance_km"),
        mean_cents(F.col("_dist_c"), F.col("_dist_n")).alias("avg_distance_per_trip"),
        ratio_round(F.col("_fare_c"), F.col("_dist_c")).alias("earnings_per_km"),
        "first_trip_date",
        "last_trip_date",
        "earnings_rank",
        "trips_rank",
        tier.otherwise(DEFAULT_TIER).alias("driver_tier"),
    )


def customer_segments(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id seen in trips (NULL one group): totals, lifetime, spend per lifetime
    day, a segment from trips and spend, and a spend rank."""
    g = trips.groupBy("customer_id").agg(
        F.count("trip_id").alias("total_trips"),
        *_money_aggs("fare", "fare_amount"),
        F.sum(cents("distance_km")).alias("_dist_c"),
        F.min(trip_date("trip_start_time")).alias("first_trip_date"),
        F.max(trip_date("trip_start_time")).alias("last_trip_date"),
    )
    g = global_rank(g, "_fare_c", "spend_rank")
    c = customers.select(
        F.col("customer_id").alias("_c_id"),
        F.col("full_name").alias("customer_name"),
        "city",
        F.col("domain").alias("email_domain"),
    )
    j = g.join(c, g["customer_id"] == c["_c_id"], "left")
    lifetime = F.datediff("last_trip_date", "first_trip_date")
    segment = None
    for name, min_trips, min_spend in CUSTOMER_SEGMENTS:
        cond = F.col("total_trips") >= min_trips
        if min_spend is not None:
            cond = cond & (F.col("_fare_c") >= min_spend * 100)
        segment = F.when(cond, name) if segment is None else segment.when(cond, name)
    return j.select(
        F.col("_c_id").alias("customer_id"),
        "customer_name",
        "city",
        "email_domain",
        "total_trips",
        from_cents(F.col("_fare_c")).alias("total_spend"),
        mean_cents(F.col("_fare_c"), F.col("_fare_n")).alias("avg_spend_per_trip"),
        from_cents(F.col("_dist_c")).alias("total_distance_km"),
        "first_trip_date",
        "last_trip_date",
        lifetime.cast("int").alias("customer_lifetime_days"),
        mean_cents(F.col("_fare_c"), lifetime).alias("revenue_per_lifetime_day"),
        segment.otherwise(DEFAULT_SEGMENT).alias("customer_segment"),
        "spend_rank",
    )


def payments_per_trip(payments: DataFrame) -> DataFrame:
    """Payments of a trip (``_p_trip``) that agree in method and status as one row; ``versions`` is
    how many there are. ``payments`` may count several in a ``versions`` column of its own."""
    own = F.sum("versions") if "versions" in payments.columns else F.count(F.lit(1))
    p = payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "payment_method", "online_payment_status")
    return p.agg(own.alias("versions")).withColumnRenamed("trip_id", "_p_trip")


def _add_payments(trips: DataFrame, per_trip: DataFrame) -> DataFrame:
    joined = trips.join(per_trip, trips["trip_id"] == per_trip["_p_trip"], "left").drop("_p_trip")
    return joined.withColumn("versions", F.coalesce("versions", F.lit(1).cast("long")))


def trips_with_payments(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Each trip with its current payments, or NULL payment fields.

    A trip has one row for each method and status; ``versions`` is how many payments it stands for
    (1 for a trip without payments). So a trip id with very many payments reaches the join as a few rows.
    """
    return _add_payments(trips, payments_per_trip(payments))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Rows are first repeated once per ``REPEAT_CHUNK`` copies and dealt out anew, so no task
    makes all copies of a row.
    """
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / REPEAT_CHUNK))
    left = F.least(F.lit(REPEAT_CHUNK), F.col(times) - F.col("_chunk") * REPEAT_CHUNK)
    dealt = df.withColumn("_chunk", F.explode(chunks)).repartition("trip_id", "_chunk")
    return dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), left))).drop(times, "_chunk", "_copy")


def monthly_revenue(
    trips: DataFrame,
    payments: DataFrame,
    growth_by: Sequence[str] = ("payment_method",),
) -> DataFrame:
    """Monthly revenue by payment method and online status with month-over-month growth.

    Growth compares each row with the previous row of the same ``growth_by`` values,
    ordered by year, month and then the remaining grouping columns (NULL first). The
    default partitions by method only, so rows of different statuses in one month may
    follow each other; pass ``("payment_method", "online_payment_status")`` to compare a
    status with its own previous month.
    """
    j = trips_with_payments(trips, payments)
    start, times = F.col("trip_start_time"), F.col("versions")
    g = j.groupBy(
        trip_year(start).alias("trip_year"),
        trip_month(start).alias("trip_month"),
        "payment_method",
        "online_payment_status",
    ).agg(
        _weighted_count(F.col("trip_id").isNotNull(), times).alias("total_trips"),
        F.countDistinct("driver_id").alias("active_drivers"),
        F.countDistinct("customer_id").alias("active_customers"),
        *_money_aggs("fare", "fare_amount", times),
        F.max(cents("fare_amount")).alias("_fare_max"),
        F.min(cents("fare_amount")).alias("_fare_min"),
        *_money_aggs("dist", "distance_km", times),
    )
    rest = [c for c in ("payment_method", "online_payment_status") if c not in growth_by]
    w = Window.partitionBy(*growth_by).orderBy(
        F.col("trip_year").asc_nulls_first(),
        F.col("trip_month").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in rest],
    )
    prev = F.lag("_fare_c").over(w)
    return g.select(
        "trip_year",
        "trip_month",
        "payment_method",
        "online_payment_status",
        "total_trips",
        "active_drivers",
        "active_customers",
        from_cents(F.col("_fare_c")).alias("total_revenue"),
        mean_cents(F.col("_fare_c"), F.col("_fare_n")).alias("avg_fare"),
        from_cents(F.col("_fare_max")).alias("max_fare"),
        from_cents(F.col("_fare_min")).alias("min_fare"),
        from_cents(F.col("_dist_c")).alias("total_distance_km"),
        mean_cents(F.col("_dist_c"), F.col("_dist_n")).alias("avg_distance_km"),
        percent_round(F.col("_fare_c") - prev, prev).alias("mom_revenue_growth_pct"),
    ).orderBy("trip_year", "trip_month")


def payment_success_rate(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly online and offline payment counts, online share and online success rate."""
    j = trips_with_payments(trips, payments)
    status = F.col("online_payment_status")
    online = status.isin(*ONLINE_STATUSES.values())
    start, times = F.col("trip_start_time"), F.col("versions")
    g = j.groupBy(trip_year(start).alias("trip_year"), trip_month(start).alias("trip_month")).agg(
        _weighted_count(online, times).alias("online_payments"),
        _weighted_count(status == OFFLINE, times).alias("offline_payments"),
        _weighted_count(status == ONLINE_STATUSES["Success"], times).alias("_success"),
    )
    return g.select(
        "trip_year",
        "trip_month",
        "online_payments",
        "offline_payments",
        percent_round(F.col("online_payments"), F.col("online_payments") + F.col("offline_payments")).alias(
            "online_share_pct"
        ),
        percent_round(F.col("_success"), F.col("online_payments")).alias("online_success_pct"),
    )
