"""Expected fares, to find trips that were charged far too much or too little."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.store import checkpoint_table, new_work_dir

FIT_ROUNDS = 25
TOLERANCE = 0.05  # of the median fare: beyond it, a fare pulls no harder however far off it is
SLOWEST_KMH = 5
LONGEST_STOP = 15  # minutes
SUSPECT_FACTOR = 2


def distance() -> Column:
    """Kilometres; some landed distances have a wrong sign."""
    return F.nanvl(F.abs("distance_km"), F.lit(0.0))


def minutes() -> Column:
    """Duration, at most what walking pace and a stop explain: a trip that was ended days later
    must not look like a long one."""
    taken = (F.unix_micros("trip_end_time") - F.unix_micros("trip_start_time")) / 60e6
    return F.least(taken, distance() * 60 / SLOWEST_KMH + LONGEST_STOP)


def fare_rates(trips: DataFrame) -> list[float]:
    """Base fare, fare per kilometre and per minute, fitted so that no single fare matters much.

    Weighted least squares, repeated: a fare weighs less the further it is from its estimate. Trips
    that are alike to 0.1 km, a minute and 0.1 of a fare are counted together first, so each round reads
    a table whose size hardly depends on the number of trips.
    """
    alike = trips.select(
        F.round(distance(), 1).alias("km"), F.round(minutes()).alias("minutes"), F.round("fare_amount", 1).alias("fare")
    )
    finite = F.abs("fare") + F.col("km") < float("inf")
    counted = alike.where(finite).groupBy("km", "minutes", "fare").agg(F.count("*").alias("trips"))
    counted = checkpoint_table(counted, new_work_dir(trips.sparkSession, "fare-counts"))
    median = counted.agg(F.percentile("fare", 0.5, F.col("trips"))).first()[0] or 0.0

    slack = max(TOLERANCE * abs(median), 0.01)
    rates, inputs = [median, 0.0, 0.0], [F.lit(1.0), F.col("km"), F.col("minutes")]
    for _ in range(FIT_ROUNDS):
        off = F.abs(F.col("fare") - sum(rate * x for rate, x in zip(rates, inputs)))
        weight = F.col("trips") * slack / F.greatest(off, F.lit(slack))
        sums = counted.agg(*[F.sum(weight * a * b) for a in inputs for b in [*inputs, F.col("fare")]]).first()
        if sums[0] is None:
            break
        table = np.array(sums, dtype=float).reshape(3, 4)
        rates = np.linalg.lstsq(table[:, :3], table[:, 3], rcond=None)[0].tolist()
    return rates


def fare_audit(trips: DataFrame) -> DataFrame:
    """Each trip's fare beside the one expected for its distance and duration.

    ``suspect`` marks fares above twice or below half of that. Trips without a fare, distance, start or
    end, and those that end before they start, are left out.
    """
    whole = trips.dropna(subset=["fare_amount", "distance_km", "trip_start_time", "trip_end_time"])
    whole = whole.where("trip_end_time >= trip_start_time").select(
        "trip_id", "fare_amount", "distance_km", "trip_start_time", "trip_end_time"
    )
    whole = checkpoint_table(whole, new_work_dir(trips.sparkSession, "fares"))
    base, per_km, per_minute = fare_rates(whole)
    expected = F.greatest(F.lit(0.01), F.round(base + per_km * distance() + per_minute * minutes(), 2))
    fare = F.col("fare_amount")
    return whole.select("trip_id", "fare_amount", expected.alias("expected_fare")).withColumn(
        "suspect", (fare > SUSPECT_FACTOR * F.col("expected_fare")) | (fare * SUSPECT_FACTOR < F.col("expected_fare"))
    )
