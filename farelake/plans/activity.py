"""Active drivers and customers, counted exactly from monthly summaries that add up.

A summary holds the ids of a month as bitmaps. Joined by OR, bitmaps count anybody once, so longer
periods need the summaries only and never the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import month_start

PERIODS = ("month", "quarter", "year")
WHO = ("driver", "customer")


def monthly_activity(trips: DataFrame) -> DataFrame:
    """Summary of each month: ``month, who, bucket, users, trips``.

    ``users`` is the bitmap of those ids that fall into ``bucket``. The rows with ``who`` NULL have
    the number of trips instead.
    """
    started = trips.where("trip_start_time is not null").withColumn("month", month_start("trip_start_time"))
    total = started.groupBy("month").agg(F.count("*").alias("trips"))
    holder = [F.struct(F.lit(who).alias("who"), F.col(f"{who}_id").alias("id")) for who in WHO]
    ids = started.select("month", F.explode(F.array(*holder)).alias("user")).where("user.id is not null").select("month", "user.*")
    users = ids.groupBy("month", "who", F.bitmap_bucket_number("id").alias("bucket"))
    users = users.agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("users"))
    return users.unionByName(total, allowMissingColumns=True)


def active_users_by_period(summaries: DataFrame) -> DataFrame:
    """Trips and exact numbers of active drivers and customers in every month, quarter and year."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS]
    spread = summaries.withColumn("p", F.explode(F.array(*starts))).select("p.*", "who", "bucket", "users", "trips")
    merged = spread.groupBy("period", "period_start", "who", "bucket").agg(F.bitmap_or_agg("users").alias("users"), F.sum("trips").alias("trips"))
    active = lambda who: F.coalesce(F.sum(F.when(F.col("who") == who, F.bitmap_count("users"))), F.lit(0)).alias(f"active_{who}s")
    return merged.groupBy("period", "period_start").agg(F.sum("trips").alias("trips"), *[active(who) for who in WHO])
