"""Distributed rank equals SQL rank(); job plans stay JVM-side and never pair all rows."""

import inspect
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelake.operators.latest import latest_per_key
from farelake.operators.rank import global_rank
from farelake.plans import jobs, silver
from farelake.tables import ENTITIES
from tests.conftest import data_dir


@pytest.mark.parametrize("seed,ranges", [(1, 4), (2, 16), (3, 1), (4, 50)])
def test_global_rank_equals_sql_rank(spark, seed, ranges):
    rnd = random.Random(seed)
    values = [rnd.choice([None, 0, 1, 2, 2, 3, 5, 8, 13, rnd.randint(-50, 500)]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, v BIGINT")
    got = global_rank(df, "v", "r", num_ranges=ranges, materialize=False)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(map(tuple, want.select("id", "r").collect()))


def test_checkpointed_input_ranks_alike(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, None, 5, 7, 1])], "id BIGINT, v BIGINT")
    got = dict(map(tuple, global_rank(df, "v", "r").select("id", "r").collect()))
    assert got == {0: 2, 1: 5, 2: 2, 3: 1, 4: 4}


def test_global_rank_ascending(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([3, None, 1, 1, 2])], "id BIGINT, v BIGINT")
    got = dict(map(tuple, global_rank(df, "v", "r", descending=False, num_ranges=3, materialize=False)
                   .select("id", "r").collect()))
    assert got == {0: 4, 1: 5, 2: 1, 3: 1, 4: 3}


def test_latest_per_key_limits_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 1), (1, 2)], "k BIGINT, ts BIGINT")
    plan = latest_per_key(df, ["k"], "ts", [])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


PLANNED = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
)


def check_plan(name, df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_python_and_no_cartesian(spark, name):
    # Unwrapped, a job returns the plan of its table instead of the table it wrote.
    check_plan(name, inspect.unwrap(getattr(jobs, name))(spark, f"{data_dir()}/sf0.001"))


@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_silver_plans_have_no_python_and_no_cartesian(spark, entity):
    check_plan(entity, silver.silver_table(spark, f"{data_dir()}/sf0.001", entity))
