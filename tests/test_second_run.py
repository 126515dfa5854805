"""Runs that continue from stored tables, against plain Python on the same rows."""

import os
from collections import Counter

import duckdb
import pytest

from farelake.plans import daily, jobs
from farelake.plans.silver import SILVER_COLUMNS, TRIP_COLUMNS, load
from farelake.sources.store import new_work_dir
from farelake.tables import CHANGE_TIME, ENTITIES, ENTITY_ORDER, arrival_day
from tests.conftest import data_dir

SPLIT = "2024-01-01"


def newest(rows, entity):
    """Latest row of each key, NULL one of them; ties go to the greatest other values."""
    ent, best = ENTITIES[entity], {}
    order = lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in (CHANGE_TIME, *ent.tie_columns())]
    for row in rows:
        if row[ent.key] not in best or order(row) > order(best[row[ent.key]]):
            best[row[ent.key]] = row
    return best


def two_states(rows, entity):
    """The state after each run as key -> row, and the number of rows without a key."""
    early = [r for r in rows if r["source_file"].split("dt=")[1][:10] < SPLIT]
    first = newest(early, entity)
    time = lambda r: r[CHANGE_TIME]
    if entity == "trips":
        mark = max(time(r) for r in first.values() if time(r))
        second = newest([r for r in rows if time(r) and time(r) > mark], entity)
        replaces = lambda old, new: True
    else:
        second = newest(rows, entity)
        replaces = lambda old, new: time(old) is not None and time(new) is not None and time(new) >= time(old)
    after = {k: r for k, r in first.items() if k is not None}
    for key, row in second.items():
        if key is not None and (key not in after or replaces(after[key], row)):
            after[key] = row
    return first, second, after


@pytest.fixture(scope="module")
def states():
    base = os.path.join(data_dir(), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    read = lambda e: con.sql(f"SELECT * FROM '{base}/{e}.parquet'")
    out = {}
    for e in ENTITY_ORDER:
        table = read(e)
        out[e] = two_states([dict(zip(table.columns, r)) for r in table.fetchall()], e)
    return out


def test_silver_runs_report_what_changed(spark, states):
    got = {(r["run"], r["table_name"]): (r["rows_added"], r["rows_changed"], r["row_count"]) for r in jobs.silver_second_run(spark, os.path.join(data_dir(), "odd")).collect()}
    assert len(got) == 12
    for e, (first, second, after) in states.items():
        key, unkeyed = ENTITIES[e].key, (None in first) + (None in second)
        shown = SILVER_COLUMNS[e] if e != "trips" else TRIP_COLUMNS
        raw = [c for c in ENTITIES[e].columns if c in shown or (c in ("first_name", "last_name") and "full_name" in shown)]
        changed = sum(any(after[k][c] != r[c] for c in raw) for k, r in first.items() if k is not None)
        rows = len(after) + unkeyed
        assert got[1, e] == (len(first), 0, len(first)), (e, key)
        assert got[2, e][0::2] == (rows - len(first), rows), e
        # Cleansing may make two different raw rows equal, never the other way round.
        assert 0.9 * changed <= got[2, e][1] <= changed, e


def test_histories_grow_by_what_is_new(spark, states):
    got = Counter((r["table_name"], r["record_key"], r["opened_in_run"], r["valid_from"].replace(tzinfo=None) if r["valid_from"] else None, r["valid_to"].year == 9999)
                  for r in jobs.history_second_run(spark, os.path.join(data_dir(), "odd")).collect())
    want, plain = Counter(), lambda r: r[CHANGE_TIME].replace(tzinfo=None) if r[CHANGE_TIME] else None
    for e, (first, second, after) in states.items():
        for key, row in first.items():
            if key is None:
                want[e, None, 1, plain(row), True] += 1
                want[e, None, 2, plain(row), True] += 1
                continue
            closes = plain(row) is not None and plain(after[key]) is not None and plain(after[key]) > plain(row)
            want[e, key, 1, plain(row), not closes] += 1
            if closes:
                want[e, key, 2, plain(after[key]), True] += 1
        for key, row in second.items():
            if key not in first or key is None:
                want[e, key, 2, plain(row), True] += 1
    assert got == want


def test_a_run_writes_no_settled_version_again(spark):
    base, store = os.path.join(data_dir(), "odd"), daily.Warehouse(spark, new_work_dir(spark, "runs-test"))
    rows = load(spark, base, "drivers")
    days = ["2023-07-01", "2024-01-01", "2024-07-01"]
    for run, day in enumerate(days):
        for _ in range(1 + (run == 1)):  # the second run is repeated and counts once
            store.load({"drivers": rows.where(arrival_day() < day)}, run)
            store.add_snapshots(["drivers"], run)
    settled = store.history("drivers").settled
    closed = [{r["scd_id"] for r in settled.read(run).select("scd_id").collect()} for run in range(3)]
    assert closed[1] and closed[2] and not closed[1] & closed[2]
    history = store.history("drivers").read()
    assert history.count() == history.select("scd_id").distinct().count()
    assert history.where("driver_id is not null and year(valid_to) = 9999").groupBy("driver_id").count().where("count > 1").count() == 0
