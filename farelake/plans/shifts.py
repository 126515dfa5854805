"""What drivers and vehicles do over time: working shifts, and trips that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import cents, from_cents
from farelake.operators.running import with_earlier

SHIFT_BREAK = "4 hours"


def driver_shifts(trips: DataFrame, pause: str = SHIFT_BREAK) -> DataFrame:
    """Shifts of each driver, with time on the road and earnings.

    A trip opens a shift if it starts more than ``pause`` after all earlier trips of the driver
    ended. Time during which several trips ran counts once: each trip adds the part that lies after
    the latest end so far. Trips without a driver, start or end, or with an end before the start,
    are left out.
    """
    valid = trips.where("driver_id is not null and trip_end_time >= trip_start_time")
    valid = valid.select("driver_id", "trip_id", "trip_start_time", "trip_end_time", cents("fare_amount").alias("fare"))
    order = ["trip_end_time", "trip_id"]
    seen = with_earlier(valid, ["driver_id"], "trip_start_time", order, greatest=["trip_end_time"])
    last = F.col("earlier_trip_end_time")
    opens = last.isNull() | (F.col("trip_start_time") > last + F.expr(f"INTERVAL {pause}"))
    fresh = F.unix_micros("trip_end_time") - F.unix_micros(F.greatest("trip_start_time", last))
    seen = seen.select(*valid.columns, opens.cast("long").alias("opens"), F.greatest(fresh, F.lit(0)).alias("busy"))
    numbered = with_earlier(seen, ["driver_id"], "trip_start_time", order, sums=["opens"])
    shift = (F.coalesce("earlier_opens", F.lit(0)) + F.col("opens")).alias("shift")
    return (
        numbered.groupBy("driver_id", shift)
        .agg(
            F.min("trip_start_time").alias("shift_start"),
            F.max("trip_end_time").alias("shift_end"),
            F.count("*").alias("trips"),
            F.floor(F.sum("busy") / 60_000_000).alias("busy_minutes"),
            from_cents(F.sum("fare")).alias("earnings"),
        )
        .drop("shift")
    )


def double_booked_trips(trips: DataFrame) -> DataFrame:
    """Trips during which the same driver or vehicle was on another trip, with the number of those.

    Trips that only touch don't clash. Pairs are never formed: of all trips of a driver, those that
    clash with one are those that start before it ends, less those that end by its start, less
    itself. Both numbers are running counts over starts and ends in order of time, where ends come
    before starts at the same time.
    """
    valid = trips.where("trip_end_time > trip_start_time")
    event = lambda time, start: F.struct(F.col(time).alias("time"), F.lit(start).alias("start"), F.lit(1 - start).alias("end"))
    holder = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
    events = (
        valid.select("trip_id", F.explode(F.array(holder("driver"), holder("vehicle"))).alias("by"), "trip_start_time", "trip_end_time")
        .where("by.id is not null")
        .select("trip_id", "by.kind", "by.id", F.explode(F.array(event("trip_start_time", 1), event("trip_end_time", 0))).alias("e"))
        .select("trip_id", "kind", "id", "e.*")
    )
    counted = with_earlier(events, ["kind", "id"], "time", ["start"], sums=["start", "end"])
    part = F.when(F.col("end") == 1, F.col("earlier_start") - 1).otherwise(-F.coalesce("earlier_end", F.lit(0)))
    clashes = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, part)), F.lit(0)).alias(f"{kind}_clashes")
    found = counted.groupBy("trip_id").agg(clashes("driver"), clashes("vehicle")).where("driver_clashes > 0 or vehicle_clashes > 0")
    columns = ["trip_id", "driver_id", "vehicle_id", "trip_start_time", "trip_end_time"]
    return valid.select(*columns).join(found, "trip_id")
