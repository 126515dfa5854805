"""Properties of the change operators on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.operators.latest import latest_per_key
from farelake.operators.replay import upsert_replay_history
from farelake.tables import ARRIVAL_DAY

SCHEMA = "k BIGINT, v STRING, ts TIMESTAMP, arrival_day STRING"
rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from(["", "a", "b", "B"])),
        st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, d) for d in (1, 2, 3)])),
        st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-04"]),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_latest_per_key_ignores_order_and_partitioning(spark, rows, seed):
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = df.orderBy(F.rand(seed)).repartition(3)
    a = latest_per_key(df, ["k"], "ts", ["v", ARRIVAL_DAY]).collect()
    b = latest_per_key(shuffled, ["k"], "ts", ["v", ARRIVAL_DAY]).collect()
    assert _sorted(map(tuple, a)) == _sorted(map(tuple, b))


@SETTINGS
@given(rows=rows_strategy)
def test_history_has_one_open_version_per_key_and_abutting_intervals(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    h = upsert_replay_history(df, "k", ["v"], "ts").where(F.col("k").isNotNull()).collect()
    by_key = {}
    for r in h:
        by_key.setdefault(r.k, []).append(r)
    for versions in by_key.values():
        assert sum(v.valid_to == dt.datetime(9999, 12, 31) for v in versions) == 1
        timed = sorted((v for v in versions if v.valid_from is not None), key=lambda v: v.valid_from)
        for a, b in zip(timed, timed[1:]):
            assert a.valid_to == b.valid_from
