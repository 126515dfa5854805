"""Streams with state: what one task holds stays small, and copies meet where they are read."""

import glob

from pyspark.sql import functions as F

from farelake.session import configure
from farelake.streaming.micro_batch import dedup_stream, run_foreach_batch


def test_keyed_state_streams_read_little_per_task(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")
    name = "spark.sql.files.maxPartitionBytes"
    before, seen = spark.conf.get(name), []

    def sink(batch, batch_id):
        seen.extend([batch.sparkSession.conf.get(name), spark.conf.get(name)])

    run_foreach_batch(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"), sink, f"{tmp_path}/ck", "small_tasks")
    assert seen == ["16m", "16m"]
    assert spark.conf.get(name) == before


def test_copies_are_merged_before_they_reach_the_state(spark, tmp_path):
    configure(spark)
    k = F.when(F.col("id") % 2 == 0, F.lit(2**53 + 1))
    rows = spark.range(0, 8000, 1, 4).select(k.alias("k"), (F.col("id") % 2 / 3).alias("x"), "id")

    def run():
        stream = spark.readStream.schema("k long, x double, id long").parquet(f"{tmp_path}/in")
        q = (
            dedup_stream(stream, ["k", "x"]).writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/ck")
            .trigger(availableNow=True).start(f"{tmp_path}/out")
        )
        q.awaitTermination()
        return q.lastProgress["stateOperators"]

    rows.write.parquet(f"{tmp_path}/in")
    state = run()
    assert len(state) == 1
    assert state[0]["customMetrics"]["numDroppedDuplicateRows"] < 20
    rows.union(spark.sql("SELECT 7L, CAST(NULL AS DOUBLE), 0L")).write.mode("append").parquet(f"{tmp_path}/in")
    run()
    got = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()), key=str)
    assert got == sorted([(2**53 + 1, 0.0), (None, 1 / 3), (7, None)], key=str)
    # A later run loads stored rows as files and replays no log of changes.
    assert not glob.glob(f"{tmp_path}/ck/state/**/*.changelog", recursive=True)
