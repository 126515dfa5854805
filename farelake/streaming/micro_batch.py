"""Stateful streams whose state is a keyed table, kept with ``foreachBatch``.

Every handler reads the state committed by the previous micro-batch, computes the next state
as a pure DataFrame function and commits it as a new version (``VersionedTable``). A batch
whose version is already committed is skipped, so a restart neither loses nor repeats a
batch. Inside a batch, rows are processed per arrival day in ascending order, so the result
is the same whether a micro-batch carries one day (``maxFilesPerTrigger``) or many.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions import cents, from_cents, online_payment_status
from farelake.operators.replay import incremental_replay
from farelake.operators.upsert import DEFAULT_FLOOR, replace_by_key
from farelake.plans.silver import TRIP_COLUMNS, upsert_per_batch
from farelake.session import settings
from farelake.sources.store import SettlingTable, VersionedTable
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME, TRIPS, with_arrival_day

# Keyed states are sorted by key, so what one task reads bounds its memory. Landing files may be
# compressed and then grow several times when read.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class _VersionedSink:
    def __init__(self, spark: SparkSession, state_path: str):
        self.table = VersionedTable(spark, state_path)

    def previous(self, batch_id: int) -> DataFrame | None:
        v = self.table.latest_version(before=batch_id)
        return None if v is None else self.table.read(v)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.is_committed(batch_id):
            return
        nxt = self.next_state(self.previous(batch_id), with_arrival_day(batch), batch_id)
        self.table.commit(nxt, batch_id)

    def next_state(self, state: DataFrame | None, rows: DataFrame, batch_id: int) -> DataFrame:
        raise NotImplementedError

    def result(self) -> DataFrame | None:
        return self.table.read()


class UpsertSink(_VersionedSink):
    """Per batch: reduce each day's own rows per key, cleanse, then upsert under the time
    guard (``>=``; a NULL on either side never replaces; NULL keys are inserted)."""

    def __init__(self, spark: SparkSession, state_path: str, entity: str):
        super().__init__(spark, state_path)
        self.entity = entity

    def next_state(self, state, rows, batch_id):
        return upsert_per_batch(self.entity, state, rows, ARRIVAL_DAY)


class HighWaterMarkSink(_VersionedSink):
    """Per batch: keep rows newer than the stored maximum change time (checked day by day),
    reduce them per trip id and replace stored rows by id without a time guard."""

    def __init__(self, spark: SparkSession, state_path: str, floor: dt.datetime = DEFAULT_FLOOR):
        super().__init__(spark, state_path)
        self.floor = floor

    def next_state(self, state, rows, batch_id):
        stored_max = None
        if state is not None:
            # One scalar: the stored table's greatest change time.
            stored_max = state.agg(F.max(CHANGE_TIME)).first()[0]
        new = incremental_replay(
            rows, TRIPS.key, TRIPS.tie_columns(), CHANGE_TIME, ARRIVAL_DAY, self.floor,
            stored_max=stored_max, first_run=state is None,
        ).select(*TRIP_COLUMNS)
        return new if state is None else replace_by_key(state, new, [TRIPS.key])


class HourlyCountSink:
    """Trips per hour of start time with an event-time watermark.

    The watermark of a day is the greatest start time of all earlier days minus ``delay``;
    rows with a NULL start or a start before their day's watermark are dropped, the rest are
    counted in whole-hour windows. Once the watermark has passed a window's end, its count is
    final and is appended once; only the counts of later windows are kept as state and replaced.
    The greatest start time seen so far is stored beside them.
    """

    def __init__(self, spark: SparkSession, state_path: str, delay: str = "2 days", window: str = "1 hour"):
        self.latest = VersionedTable(spark, f"{state_path.rstrip('/')}/latest_start")
        self.counts = SettlingTable(spark, f"{state_path.rstrip('/')}/counts")
        self.delay = F.expr(f"INTERVAL {delay}")
        self.window = window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.latest.is_committed(batch_id):
            return
        before = self.latest.latest_version(before=batch_id)
        seen = F.lit(None if before is None else self.latest.read(before).first()[0]).cast("timestamp")
        rows, ts = with_arrival_day(batch), "trip_start_time"
        per_day = rows.groupBy(ARRIVAL_DAY).agg(F.max(ts).alias("_m"))
        earlier = Window.orderBy(ARRIVAL_DAY).rowsBetween(Window.unboundedPreceding, -1)
        marks = per_day.select(ARRIVAL_DAY, (F.greatest(F.max("_m").over(earlier), seen) - self.delay).alias("_mark"))
        # One row per arrival day: bounded by the calendar, safe to broadcast.
        kept = rows.join(F.broadcast(marks), ARRIVAL_DAY, "left").where(
            F.col(ts).isNotNull() & (F.col("_mark").isNull() | (F.col(ts) >= F.col("_mark")))
        )
        windows = kept.groupBy(F.window(ts, self.window).alias("w")).agg(F.count(F.lit(1)).alias("trips"))
        counts = windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")
        pending = self.counts.pending_before(batch_id)
        if pending is not None:
            counts = pending.unionByName(counts).groupBy("window_start", "window_end").agg(F.sum("trips").alias("trips"))
        latest = rows.agg(F.greatest(F.max(ts), seen).alias("latest_start")).first()[0]
        mark = F.lit(latest).cast("timestamp") - self.delay
        final = F.coalesce(F.col("window_end") <= mark, F.lit(False))
        self.counts.commit(counts.where(final), counts.where(~final), batch_id)
        self.latest.commit(batch.sparkSession.createDataFrame([(latest,)], "latest_start timestamp"), batch_id)

    def result(self) -> DataFrame | None:
        return self.counts.read()


def run_foreach_batch(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> StreamingQuery:
    """Drain the available files through ``sink`` and stop."""
    with settings(stream.sparkSession, TASK_SIZES):
        q = (
            stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .queryName(name)
            .start()
        )
        q.awaitTermination()
    return q


def dedup_stream(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Drop repeated rows (equal in ``columns``, NULL equal to NULL) across the whole stream.

    Copies that are read together are merged where they are read, so a group of identical
    copies, however large, sends few rows to the task that holds its row. Seen rows live in
    one checkpointed state store (RocksDB, so state outgrows memory), which drops the rest.
    """

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # some thousand rows each
            read = pa.Table.from_batches([batch])
            yield from read.group_by(read.column_names, use_threads=False).aggregate([]).to_batches()

    rows = stream.select(*columns)
    return rows.mapInArrow(merge_copies, rows.schema).dropDuplicates(columns)


def payment_status_totals(stream: DataFrame) -> DataFrame:
    """Running payment rows and exact amounts per online payment status."""
    labelled = stream.withColumn(
        "online_payment_status", online_payment_status("payment_method", "payment_status")
    )
    g = labelled.groupBy("online_payment_status").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum(cents("amount")).alias("_c")
    )
    return g.select("online_payment_status", "payment_rows", from_cents(F.col("_c")).alias("amount"))


def overwrite_each_batch(path: str):
    """``foreachBatch`` handler that rewrites the full result table at ``path``."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handler
