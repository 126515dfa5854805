"""Landing files: headered CSV, one folder per entity, ``dt=YYYY-MM-DD`` subfolders by arrival.

Reading and writing share one set of options so that a CSV round trip is exact: text keeps
its spaces, case and Unicode, empty strings stay distinct from NULL, embedded newlines and
quotes survive, and timestamps keep microseconds and their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # NULL is written as \N; an empty string is written quoted. On read, an unquoted empty
    # field is NULL too, so files from producers that leave NULLs empty also load.
    "nullValue": "\\N",
}


def landing_path(landing_dir: str, entity: str) -> str:
    return f"{landing_dir.rstrip('/')}/{entity}"


def read_landing(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Batch read of a landing folder; types are inferred when no schema is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "false").schema(schema).csv(path)


def infer_landing_schema(spark: SparkSession, path: str) -> T.StructType:
    """Column types inferred from every CSV file under ``path`` (a full read of the data)."""
    return read_landing(spark, path).schema


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of the files under ``path`` not seen before, under a declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` caps a micro-batch.
    """
    reader = spark.readStream.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Arrival-day folders are not columns of the landing rows.
    return reader.csv(path).select(*schema.fieldNames())
