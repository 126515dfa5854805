"""Entity catalogue: column layout, keys and tie-break order of every landing table.

Every landing table is append-only: it holds every version of every record, with
``last_updated_timestamp`` as the change time and ``source_file`` naming the landing file
(``landing/<entity>/dt=YYYY-MM-DD/<file>.csv``), whose ``dt`` part is the arrival day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TIME = "last_updated_timestamp"
SOURCE_FILE = "source_file"
ARRIVAL_DAY = "arrival_day"


@dataclass(frozen=True)
class Entity:
    """One landing entity: its name, key and declared columns (in landing order)."""

    name: str
    key: str
    ddl: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def tie_columns(self, key_cols: list[str] | None = None) -> list[str]:
        """Columns that break ties between rows with the same key and change time.

        By default every other column, in landing order, ``source_file`` last.
        """
        keys = set(key_cols or [self.key])
        return [c for c in self.columns if c not in keys and c != CHANGE_TIME]


TRIPS = Entity(
    "trips",
    "trip_id",
    "trip_id BIGINT, driver_id BIGINT, customer_id BIGINT, vehicle_id BIGINT, "
    "pickup_location_id BIGINT, dropoff_location_id BIGINT, trip_start_time TIMESTAMP, "
    "trip_end_time TIMESTAMP, distance_km DOUBLE, fare_amount DOUBLE, "
    "last_updated_timestamp TIMESTAMP, source_file STRING",
)
PAYMENTS = Entity(
    "payments",
    "payment_id",
    "payment_id BIGINT, trip_id BIGINT, payment_method STRING, payment_status STRING, "
    "amount DOUBLE, last_updated_timestamp TIMESTAMP, source_file STRING",
)
CUSTOMERS = Entity(
    "customers",
    "customer_id",
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
    "phone_number STRING, city STRING, last_updated_timestamp TIMESTAMP, source_file STRING",
)
DRIVERS = Entity(
    "drivers",
    "driver_id",
    "driver_id BIGINT, first_name STRING, last_name STRING, phone_number STRING, city STRING, "
    "vehicle_id BIGINT, driver_rating DOUBLE, last_updated_timestamp TIMESTAMP, source_file STRING",
)
VEHICLES = Entity(
    "vehicles",
    "vehicle_id",
    "vehicle_id BIGINT, make STRING, model STRING, model_year INT, vehicle_type STRING, "
    "last_updated_timestamp TIMESTAMP, source_file STRING",
)
LOCATIONS = Entity(
    "locations",
    "location_id",
    "location_id BIGINT, city STRING, zone STRING, last_updated_timestamp TIMESTAMP, "
    "source_file STRING",
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (TRIPS, PAYMENTS, CUSTOMERS, DRIVERS, VEHICLES, LOCATIONS)
}
# Ingest order of the whole refresh: facts first, as the landing jobs receive them.
ENTITY_ORDER = ["trips", "payments", "customers", "drivers", "vehicles", "locations"]


def read_entity(spark: SparkSession, base_dir: str, entity: str | Entity) -> DataFrame:
    """Read a landing entity and project it to its declared columns and types."""
    ent = ENTITIES[entity] if isinstance(entity, str) else entity
    path = f"{base_dir.rstrip('/')}/{ent.name}.parquet"
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ent.schema.fields])


def arrival_day(source_file: Column | str = SOURCE_FILE) -> Column:
    """The ``dt=YYYY-MM-DD`` part of a landing path, as an ISO string (sorts by time).

    NULL when the path carries no arrival day.
    """
    day = F.regexp_extract(source_file, r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day != "", day)


def with_arrival_day(df: DataFrame, name: str = ARRIVAL_DAY) -> DataFrame:
    return df.withColumn(name, arrival_day(F.col(SOURCE_FILE)))
