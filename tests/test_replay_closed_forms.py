"""The set-based replays equal a literal day-by-day simulation on small, dirty inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators.latest import latest_per_key
from farelake.operators.replay import (
    apply_upserts,
    incremental_replay,
    incremental_replay_history,
    upsert_replay,
    upsert_replay_history,
)
from farelake.tables import ARRIVAL_DAY, with_arrival_day
from tests import bruteforce as bf

SCHEMA = "k BIGINT, a STRING, b BIGINT, ts TIMESTAMP, source_file STRING"
TIES = ["a", "b", "source_file"]
COLS = ["k", "a", "b", "ts", "source_file"]
DAYS = [f"2024-01-{d:02d}" for d in (1, 2, 3, 5, 8, 9, 12, 20)]
TIMES = [
    None,
    dt.datetime(1985, 6, 1),  # older than the high-water-mark floor
    dt.datetime(2023, 12, 31, 10),
    dt.datetime(2024, 1, 1, 9),
    dt.datetime(2024, 1, 2, 9),
    dt.datetime(2024, 1, 2, 9),
    dt.datetime(2024, 1, 4, 0, 0, 0, 123456),
    dt.datetime(2024, 1, 9),
]


def make_rows(seed, n=160):
    """Made-up landing rows: NULL keys and times, ties, repeats and late arrivals."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = rnd.choice(DAYS)
        rows.append(
            {
                "k": rnd.choice([None, 1, 2, 3, 4, 5, 6, 7, 8]),
                "a": rnd.choice([None, "", "x", "y", "Z", " x"]),
                "b": rnd.choice([None, 1, 2]),
                "ts": rnd.choice(TIMES),
                "source_file": f"landing/e/dt={day}/e-w00-0{rnd.randint(0, 2)}.csv",
            }
        )
    for _ in range(n // 8):  # whole rows delivered again, possibly in a later file
        r = dict(rnd.choice(rows))
        if rnd.random() < 0.5:
            r["source_file"] = f"landing/e/dt={rnd.choice(DAYS)}/e-w01-00.csv"
        rows.append(r)
    for r in rows:
        r[ARRIVAL_DAY] = r["source_file"].split("dt=")[1][:10]
    return rows


def frame(spark, rows):
    df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMA)
    return with_arrival_day(df)


def canon(records, cols):
    def key(t):
        return tuple((0, "") if v is None else (1, str(v)) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in records), key=key)


SEEDS = [1, 2, 3, 4, 5]


@pytest.mark.parametrize("seed", SEEDS)
def test_upsert_replay_matches_daily_loop(spark, seed):
    rows = make_rows(seed)
    got = upsert_replay(frame(spark, rows), "k", TIES, "ts").collect()
    state, _ = bf.upsert_replay(rows, "k", "ts", TIES, ARRIVAL_DAY)
    assert canon([r.asDict() for r in got], COLS) == canon(state, COLS)


@pytest.mark.parametrize("seed", SEEDS)
def test_upsert_history_matches_daily_snapshots(spark, seed):
    rows = make_rows(seed)
    got = upsert_replay_history(frame(spark, rows), "k", TIES, "ts").collect()
    _, versions = bf.upsert_replay(rows, "k", "ts", TIES, ARRIVAL_DAY)
    cols = COLS + ["updated_at", "valid_from", "valid_to"]
    assert canon([r.asDict() for r in got], cols) == canon(versions, cols)


@pytest.mark.parametrize("seed", SEEDS)
def test_incremental_matches_daily_loop(spark, seed):
    rows = make_rows(seed)
    got = incremental_replay(frame(spark, rows), "k", TIES, "ts").collect()
    table, _ = bf.incremental_replay(rows, "k", "ts", TIES, ARRIVAL_DAY)
    assert canon([r.asDict() for r in got], COLS) == canon(table, COLS)


@pytest.mark.parametrize("seed", SEEDS)
def test_incremental_history_matches_daily_snapshots(spark, seed):
    rows = make_rows(seed)
    got = incremental_replay_history(frame(spark, rows), "k", TIES, "ts").collect()
    _, versions = bf.incremental_replay(rows, "k", "ts", TIES, ARRIVAL_DAY)
    cols = COLS + ["updated_at", "valid_from", "valid_to"]
    assert canon([r.asDict() for r in got], cols) == canon(versions, cols)


@pytest.mark.parametrize("seed", SEEDS)
def test_per_batch_upserts_match_sequential_batches(spark, seed):
    rows = make_rows(seed)
    df = frame(spark, rows)
    winners = latest_per_key(df, ["k", ARRIVAL_DAY], "ts", TIES)
    got = apply_upserts(None, winners, "k", "ts", ARRIVAL_DAY).collect()
    want = bf.upsert_per_batch(rows, "k", "ts", TIES, ARRIVAL_DAY)
    assert canon([r.asDict() for r in got], COLS) == canon(want, COLS)


@pytest.mark.parametrize("seed", SEEDS)
def test_per_batch_upserts_continue_from_stored_state(spark, seed):
    rows = make_rows(seed)
    cut = "2024-01-05"
    early = [r for r in rows if r[ARRIVAL_DAY] <= cut]
    late = [r for r in rows if r[ARRIVAL_DAY] > cut]
    first = apply_upserts(
        None, latest_per_key(frame(spark, early), ["k", ARRIVAL_DAY], "ts", TIES), "k", "ts", ARRIVAL_DAY
    )
    second = apply_upserts(
        first, latest_per_key(frame(spark, late), ["k", ARRIVAL_DAY], "ts", TIES), "k", "ts", ARRIVAL_DAY
    ).collect()
    want = bf.upsert_per_batch(rows, "k", "ts", TIES, ARRIVAL_DAY)
    assert canon([r.asDict() for r in second], COLS) == canon(want, COLS)


def test_history_versions_never_overlap(spark):
    rows = make_rows(11, n=300)
    h = upsert_replay_history(frame(spark, rows), "k", TIES, "ts").where(F.col("k").isNotNull())
    open_per_key = h.where(F.col("valid_to") == dt.datetime(9999, 12, 31)).groupBy("k").count()
    assert open_per_key.where("count <> 1").count() == 0
    assert h.where(F.col("valid_from") >= F.col("valid_to")).count() == 0
