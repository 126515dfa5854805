"""Full type 2 histories built from every landed version.

Daily snapshots miss versions that a later one replaced within a day, and versions that arrive after
their successor. Here each landed version gets its interval. A run merges newly landed rows into the
stored history, where late versions take their place between stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.replay import OPEN_END
from farelake.plans.silver import TRIP_COLUMNS, to_silver
from farelake.sources.store import VersionedTable
from farelake.tables import ARRIVAL_DAY, CHANGE_TIME, ENTITIES, with_arrival_day


def landed_versions(entity: str, raw: DataFrame) -> DataFrame:
    """Landing rows with a key and a change time, as versions: the other columns in ``landed``."""
    ent = ENTITIES[entity]
    rows = with_arrival_day(raw).where(F.col(ent.key).isNotNull() & F.col(CHANGE_TIME).isNotNull())
    arrival = F.col(ARRIVAL_DAY).try_cast("date").alias("first_arrival")
    return rows.select(ent.key, CHANGE_TIME, F.struct(*ent.tie_columns()).alias("landed"), arrival)


def with_intervals(dealt: DataFrame, key: str) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``arrived_late`` to versions dealt out by key and ``_month``.

    A task sorts the versions of one key and month; what follows in later months is carried over from
    one row per month, so a key may have any number of versions.
    """
    later = Window.partitionBy(key).orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_month").orderBy(F.desc(CHANGE_TIME))
    months = dealt.groupBy(key, "_month").agg(F.min(CHANGE_TIME).alias("_first"), F.min("first_arrival").alias("_arrival"))
    carried = months.select(
        key, "_month", F.min("_first").over(later).alias("_next_time"), F.min("_arrival").over(later).alias("_later_arrival")
    )
    end = F.lit(OPEN_END).cast("timestamp")
    arrivals = F.min("first_arrival").over(within.rowsBetween(Window.unboundedPreceding, -1))
    found = dealt.join(carried, [key, "_month"]).withColumns(
        {
            "valid_from": F.col(CHANGE_TIME),
            "valid_to": F.coalesce(F.lag(CHANGE_TIME).over(within), "_next_time", end),
            "arrived_late": F.coalesce(F.least(arrivals, "_later_arrival") < F.col("first_arrival"), F.lit(False)),
        }
    )
    return found.drop("_month", "_next_time", "_later_arrival")


def full_history(entity: str, raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The history of an entity after ``raw`` has landed on top of the ``stored`` history.

    Rows with the same key and change time are one version; the greatest by the remaining columns in
    landing order gives its values. The result has the cleansed silver columns, the interval, the first
    arrival day, whether a later version arrived earlier, and the row as it landed, from which the next
    run judges ties. How the rows are spread over runs changes nothing.
    """
    ent = ENTITIES[entity]
    rows = landed_versions(entity, raw)
    if stored is not None:
        rows = rows.unionByName(stored.select(rows.columns))
    # Rows move once: what follows needs those of a key and month together.
    dealt = rows.withColumn("_month", F.date_trunc("month", CHANGE_TIME)).repartition(ent.key, "_month")
    versions = dealt.groupBy(ent.key, "_month", CHANGE_TIME).agg(F.max("landed").alias("landed"), F.min("first_arrival").alias("first_arrival"))
    dated = with_intervals(versions, ent.key).select("*", "landed.*")
    if entity == "trips":
        return dated.select(*TRIP_COLUMNS, *[c for c in dated.columns if c not in ent.columns])
    return to_silver(entity, dated)


def extend_history(entity: str, raw: DataFrame, table: VersionedTable, run: int) -> None:
    """Merge rows that landed since the last run into the stored history of an entity."""
    before = table.latest_version(before=run)
    table.commit(full_history(entity, raw, None if before is None else table.read(before)), run)
