"""Ingest of landing files whose header changes over time, and whose lines may be malformed.

Files are read as a stream of lines. Each line is split under the header of its own file, so values
go to columns by name. A micro-batch writes one version of two tables: bronze, which gains the
columns that a header brings for the first time, and the rejects. A batch that is repeated after a
restart replaces its version, so no line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.csv_line import fits, raw_fields, typed, unquoted
from farelake.session import job, settings
from farelake.sources.landing import landing_path
from farelake.sources.store import VersionedTable
from farelake.streaming.micro_batch import run_foreach_batch
from farelake.tables import CHANGE_TIME, SOURCE_FILE

MOST_FILES = 10_000  # files of a micro-batch, which bounds the table of their headers
# Landing files are often small. Spark counts each as 4 MB at least, so that a task would get only a few.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "256k"}


def split_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line, header, fields, malformed, bad_column`` of every data line.

    ``lines`` has ``file``, ``place`` (a number or struct that orders the lines of a file),
    ``source_file`` and ``line``. The first line of a file is its header. ``fields`` is NULL if quotes are wrong;
    ``bad_column`` is the first column whose value doesn't fit it, NULL if the quotes or the number
    of fields are wrong.
    """
    first = F.min(F.struct("place", "line")).alias("first")
    headers = lines.groupBy("file").agg(first).select("file", F.col("first.place").alias("top"), F.split("first.line", ",").alias("header"))
    named = F.broadcast(headers.checkpoint())  # a row for each file of the batch, found once for all uses of the lines
    data = lines.join(named, "file").where("place != top")
    data = data.withColumn("fields", raw_fields(F.col("line")))
    # A missing or surplus field fits nothing, so that one look at the fields finds every malformed line.
    fit = F.zip_with("header", "fields", lambda name, field: F.when(name.isNotNull() & field.isNotNull(), fits(name, unquoted(field))))
    malformed = ~F.coalesce(F.forall(fit, lambda x: x), F.lit(False))
    wrong = F.filter(F.zip_with("header", fit, lambda name, x: F.when(~x, name)), lambda name: name.isNotNull())
    bad = F.when(F.size("fields") == F.size("header"), F.get(wrong, F.lit(0)))
    return data.select("source_file", "line", "header", "fields", malformed.alias("malformed"), bad.alias("bad_column"))


class LineSink:
    """Writes the well-formed lines of each micro-batch to ``bronze``, the others to ``rejects``."""

    def __init__(self, spark: SparkSession, work_dir: str, entity: str):
        self.bronze = VersionedTable(spark, f"{work_dir}/bronze_lines/{entity}")
        self.rejects = VersionedTable(spark, f"{work_dir}/rejected_lines/{entity}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.bronze.is_committed(batch_id):
            return
        # Places are stored, so that every pass over the batch sees the same first lines.
        lines = split_lines(batch.withColumn("place", F.struct("block", F.monotonically_increasing_id())).checkpoint())
        self.rejects.commit(lines.where("malformed").select("source_file", "line", "bad_column"), batch_id)
        before = self.bronze.latest_version(before=batch_id)
        known = [] if before is None else self.bronze.read(before).columns
        headers = sorted(r["header"] for r in lines.select("header").distinct().collect())  # a few lists of names
        found = dict.fromkeys([*known, *(name for header in headers for name in header)])
        names = [name for name in found if name not in (CHANGE_TIME, SOURCE_FILE)]
        # Position 0 stands for a header without the column; F.get gives NULL for it.
        value = lambda name: typed(name, F.get("fields", F.array_position("header", name).cast("int") - 1)).alias(name)
        self.bronze.commit(lines.where("not malformed").select(*map(value, [*names, CHANGE_TIME]), SOURCE_FILE), batch_id)


@job
def ingest_lines(spark: SparkSession, landing_dir: str, work_dir: str, entity: str, max_files: int = MOST_FILES) -> tuple[DataFrame, DataFrame]:
    """Ingest the files of ``entity`` that haven't been read yet; returns its bronze table and its
    rejected lines.

    ``source_file`` names a file from the landing folder on. It may also be a folder of that name with
    several parts, each under a header of its own, as Spark writes them. Rows stored before a column
    came up hold NULL in it.
    """
    folder = landing_dir.rstrip("/").rsplit("/", 1)[-1]
    below = F.regexp_replace(F.substring_index("_metadata.file_path", f"/{folder}/", -1), r"(\.csv)/.*", "$1")
    stream = spark.readStream.format("text").option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", "true")
    lines = stream.load(landing_path(landing_dir, entity)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.concat(F.lit(f"{folder}/"), below).alias("source_file"), F.col("value").alias("line"),
    )
    sink = LineSink(spark, work_dir, entity)
    with settings(spark, SMALL_FILES):
        run_foreach_batch(lines, sink, f"{work_dir}/_checkpoints/lines_{entity}", f"lines_{entity}")
    return sink.bronze.read_all(), sink.rejects.read_all()
