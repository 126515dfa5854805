"""Bronze ingest: landing CSV files to append-only bronze tables with Structured Streaming.

Each entity is its own stream with its own declared schema, checkpoint and Parquet table.
The run-once trigger drains the files present and stops; the checkpoint remembers every file
read, so a rerun adds nothing and a file already read is never read again. Rows are not
filtered, cleansed or deduplicated: bronze keeps every version and every repeat.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelake.sources.landing import infer_landing_schema, landing_path, read_landing_stream
from farelake.sources.store import COMPRESSION
from farelake.tables import ENTITIES, ENTITY_ORDER


@dataclass(frozen=True)
class BronzeLayout:
    """Where the landing folders, bronze tables and stream checkpoints live."""

    landing_dir: str
    bronze_dir: str
    checkpoint_dir: str

    def table(self, entity: str) -> str:
        return f"{self.bronze_dir.rstrip('/')}/{entity}"

    def checkpoint(self, entity: str) -> str:
        return f"{self.checkpoint_dir.rstrip('/')}/bronze_{entity}"

    def landing(self, entity: str) -> str:
        return landing_path(self.landing_dir, entity)


def start_bronze_stream(
    spark: SparkSession,
    layout: BronzeLayout,
    entity: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start one entity's ingest: new landing files, appended to its bronze table."""
    schema = schema or ENTITIES[entity].schema
    stream = read_landing_stream(spark, layout.landing(entity), schema, max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("compression", COMPRESSION)
        .option("checkpointLocation", layout.checkpoint(entity))
        .trigger(availableNow=True)
        .queryName(f"bronze_{entity}")
        .start(layout.table(entity))
    )


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for every stream; raise one error naming each stream that failed."""
    failures = []
    for name, q in queries.items():
        try:
            q.awaitTermination()
            if q.exception() is not None:
                failures.append(f"{name}: {q.exception()}")
        except Exception as exc:
            failures.append(f"{name}: {exc}")
    if failures:
        raise RuntimeError("bronze ingest failed: " + "; ".join(failures))


def ingest_entities(
    spark: SparkSession,
    layout: BronzeLayout,
    entities: Iterable[str] = ENTITY_ORDER,
    schemas: dict[str, T.StructType] | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Run the ingest of several entities in one job and return their bronze table paths.

    All streams start before any is awaited, so they share the cluster; the call returns
    only when every stream has drained its files, and raises if any failed.
    """
    schemas = schemas or {}
    queries = {
        e: start_bronze_stream(spark, layout, e, schemas.get(e), max_files_per_trigger) for e in entities
    }
    await_all(queries)
    return {e: layout.table(e) for e in queries}


def read_bronze(spark: SparkSession, layout: BronzeLayout, entity: str) -> DataFrame:
    """A bronze table as committed by its stream (the sink's log lists committed files)."""
    return spark.read.schema(ENTITIES[entity].schema).parquet(layout.table(entity))


def bronze_row_counts(spark: SparkSession, layout: BronzeLayout, entities: Iterable[str] = ENTITY_ORDER) -> DataFrame:
    """Rows landed in each bronze table: one row per entity."""
    from pyspark.sql import functions as F

    parts = [
        read_bronze(spark, layout, e).agg(F.count(F.lit(1)).alias("bronze_rows")).select(
            F.lit(e).alias("entity"), "bronze_rows"
        )
        for e in entities
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_with_inferred_schemas(
    spark: SparkSession, layout: BronzeLayout, entities: Iterable[str] = ENTITY_ORDER
) -> DataFrame:
    """Infer each entity's column types from its landing files, run its stream under that
    schema, and report per column the inferred and declared types and the rows landed."""
    from pyspark.sql import functions as F

    schemas = {e: infer_landing_schema(spark, layout.landing(e)) for e in entities}
    queries = {e: start_bronze_stream(spark, layout, e, schemas[e]) for e in schemas}
    await_all(queries)
    rows = []
    for e, schema in schemas.items():
        declared = {f.name: f.dataType.simpleString() for f in ENTITIES[e].schema.fields}
        for i, f in enumerate(schema.fields):
            rows.append((e, i + 1, f.name, f.dataType.simpleString(), declared.get(f.name)))
    report = spark.createDataFrame(
        rows, "entity STRING, ordinal INT, column_name STRING, inferred_type STRING, declared_type STRING"
    )
    landed = None
    for e in schemas:
        part = spark.read.parquet(layout.table(e)).agg(F.count(F.lit(1)).alias("bronze_rows")).select(
            F.lit(e).alias("entity"), "bronze_rows"
        )
        landed = part if landed is None else landed.unionByName(part)
    return report.join(F.broadcast(landed), "entity")
