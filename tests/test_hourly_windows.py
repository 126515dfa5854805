"""Hourly windows: each is written once, when no later row can fall into it."""

import datetime as dt
import random
from collections import Counter

from farelake.sources.store import new_work_dir
from farelake.streaming.micro_batch import HourlyCountSink


def test_windows_are_appended_once_when_final(spark):
    random.seed(2)
    start, sink = dt.datetime(2024, 1, 1), HourlyCountSink(spark, new_work_dir(spark, "hourly"))
    latest, want = None, Counter()
    for batch in range(5):
        rows = [start + dt.timedelta(days=batch * 1.5 - random.choice([0, 0, 1, 3]), minutes=random.randrange(1440)) for _ in range(60)]
        mark = latest and latest - dt.timedelta(days=2)
        want.update(t.replace(minute=0) for t in rows if mark is None or t >= mark)
        latest = max([*rows, latest or start])
        day = f"landing/trips/dt=2024-02-0{batch + 1}/a.csv"
        frame = spark.createDataFrame([(t, day) for t in rows] + [(None, day)], "trip_start_time timestamp, source_file string")
        for _ in range(1 + batch % 2):  # a repeated batch counts once
            sink(frame, batch)
    assert {r["window_start"]: r["trips"] for r in sink.result().collect()} == want
    final = [r["window_start"] for v in range(5) for r in sink.counts.settled.read(v).collect()]
    assert len(final) == len(set(final)) > 0 and max(final) + dt.timedelta(hours=1) <= latest - dt.timedelta(days=2)
    pending = {r["window_start"] for r in sink.counts.pending.read().collect()}
    assert pending and not pending & set(final)
