"""Closed-form replays equal the literal daily simulation on the real landing tables."""

import os

import pytest

from farelake.operators.replay import (
    incremental_replay,
    incremental_replay_history,
    upsert_replay,
    upsert_replay_history,
)
from farelake.tables import ARRIVAL_DAY, ENTITIES, read_entity, with_arrival_day
from tests import bruteforce as bf
from tests.conftest import data_dir
from tests.test_replay_closed_forms import canon

VERSION = ["updated_at", "valid_from", "valid_to"]


def _rows(spark, dataset, entity):
    df = with_arrival_day(read_entity(spark, os.path.join(data_dir(), dataset), entity))
    return df, [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset,entity", [("odd", "customers"), ("odd", "drivers"), ("odd", "locations"),
                                            ("sf0.001", "payments")])
def test_upsert_replay_on_tables(spark, dataset, entity):
    ent = ENTITIES[entity]
    df, rows = _rows(spark, dataset, entity)
    state, versions = bf.upsert_replay(rows, ent.key, "last_updated_timestamp", ent.tie_columns(), ARRIVAL_DAY)
    got = [r.asDict() for r in upsert_replay(df, ent.key, ent.tie_columns()).collect()]
    assert canon(got, ent.columns) == canon(state, ent.columns)
    got_h = [r.asDict() for r in upsert_replay_history(df, ent.key, ent.tie_columns()).collect()]
    assert canon(got_h, ent.columns + VERSION) == canon(versions, ent.columns + VERSION)


def test_incremental_replay_on_trips(spark):
    ent = ENTITIES["trips"]
    df, rows = _rows(spark, "sf0.001", "trips")
    table, versions = bf.incremental_replay(rows, ent.key, "last_updated_timestamp", ent.tie_columns(), ARRIVAL_DAY)
    got = [r.asDict() for r in incremental_replay(df, ent.key, ent.tie_columns()).collect()]
    assert canon(got, ent.columns) == canon(table, ent.columns)
    got_h = [r.asDict() for r in incremental_replay_history(df, ent.key, ent.tie_columns()).collect()]
    assert canon(got_h, ent.columns + VERSION) == canon(versions, ent.columns + VERSION)
