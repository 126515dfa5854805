"""Intermediate results that survive the loss of executors, and batches that fit their memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the cluster shares.

    A session without one gets it in the warehouse, which all executors reach too.
    """
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_batches(df: DataFrame) -> None:
    """Let Spark hand texts to Python in batches of 8 MB; the default of 64 MB takes several
    times that much on either side, for every running task."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
