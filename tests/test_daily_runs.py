"""Daily runs on stored tables end where the set-based replays of all days do."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.plans.daily import Warehouse, run_day
from farelake.plans.history import dimension_history, trips_history
from farelake.plans.silver import silver_replay, trips_incremental
from farelake.sources.store import new_work_dir
from farelake.tables import ENTITIES
from tests.compare import as_counter

RUN_TIME = dt.datetime(2024, 5, 1)
DAYS = ["2024-01-01", "2024-01-02", "2024-01-05"]


def landing(spark, entity):
    """Made-up rows: late and repeated ones, equal times, and rows without a key or a time."""
    ent = ENTITIES[entity]
    early, noon, late = (dt.datetime(2024, 1, d, 12) for d in (1, 2, 4))
    rows = [
        (1, early, 0), (1, noon, 1), (1, early, 2), (2, noon, 0), (2, noon, 1), (2, late, 2), (3, None, 0), (3, late, 1),
        (4, early, 1), (5, late, 2), (5, late, 2), (None, early, 0), (None, late, 1), (None, None, 2), (6, None, 2),
    ]
    keyed = spark.createDataFrame(rows, "k long, t timestamp, d int")
    day = F.element_at(F.array(*map(F.lit, DAYS)), F.col("d") + 1)
    known = {ent.key: F.col("k"), "last_updated_timestamp": F.col("t"), "source_file": F.concat(F.lit("landing/e/dt="), day, F.lit("/a.csv"))}
    other = lambda f: F.col("t" if f.dataType.typeName() == "timestamp" else "d")
    return keyed.select(*[known.get(f.name, other(f)).cast(f.dataType).alias(f.name) for f in ent.schema])


@pytest.mark.parametrize("entity", ["customers", "payments", "trips"])
def test_daily_runs_equal_the_replay(spark, entity):
    raw, folder = landing(spark, entity), new_work_dir(spark, "daily-test")
    for day in [*DAYS, DAYS[-1]]:  # the last day runs twice and counts once
        rows = run_day(spark, entity, raw, folder, day, RUN_TIME)
    store = Warehouse(spark, folder)
    silver, history = store.silver(entity).read(), store.history(entity).read().drop("opened_in_run")
    if entity == "trips":
        want, versions = trips_incremental(raw), trips_history(raw)
    else:
        want, versions = silver_replay(entity, raw, RUN_TIME), dimension_history(entity, raw, RUN_TIME)
    assert rows == want.count()
    assert as_counter(silver.collect()) == as_counter(want.collect())
    assert as_counter(history.drop("scd_id").collect()) == as_counter(versions.drop("scd_id").collect())
    assert history.select("scd_id").distinct().count() == history.count() == versions.select("scd_id").distinct().count()
