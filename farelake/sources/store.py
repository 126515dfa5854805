"""Shared work folders and versioned state tables on a Hadoop-compatible file system.

Parquet tables cannot be merged in place, and a table cannot be overwritten while it is being
read. A keyed state therefore lives as numbered versions ``<path>/v=<n>``; a version counts
once its ``_SUCCESS`` marker exists. Writing version ``n`` again after a crash replaces the
partial output, so a micro-batch replayed after a restart is applied exactly once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Of stored tables: ids and times take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Every executor must be able to reach it."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/farelake/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: cuts lineage through shared storage, so a
    lost executor never forces a recompute of everything upstream."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A keyed table kept as committed versions under one folder.

    With a ``key``, each version is stored in buckets by it and registered in the session's catalog,
    so joining stored tables on their key moves no rows. A session that didn't write a version reads
    it as plain Parquet.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def _committed(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:010d}"

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/_SUCCESS")

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._committed() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        if self.key and self.spark.catalog.tableExists(self._name(v)):
            return self.spark.table(self._name(v))
        return self.spark.read.parquet(self.version_path(v))

    def read_all(self, up_to: int | None = None) -> DataFrame | None:
        """Rows of all versions, up to one of them, for tables whose versions add to each other.
        The newest version names the columns; older rows hold NULL in those they lack."""
        versions = [v for v in self._committed() if up_to is None or v <= up_to]
        if not versions:
            return None
        newest = self.read(versions[-1]).schema
        return self.spark.read.schema(newest).parquet(*[self.version_path(v) for v in versions])

    def commit(self, df: DataFrame, version: int) -> None:
        path = self.version_path(version)
        if self.key:
            self._commit_buckets(df, version)
            fs, p = _fs(self.spark, path)
            if fs.getContentSummary(p).getLength():
                return
            # Without rows there are no buckets, and no file that tells the columns.
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)

    def commit_counted(self, df: DataFrame, version: int) -> int:
        """Commit a version and return its number of rows, counted as they are written."""
        written = Observation()
        self.commit(df.observe(written, F.count(F.lit(1)).alias("rows")), version)
        return written.get["rows"]

    def _name(self, version: int) -> str:
        return f"farelake_{hashlib.md5(self.version_path(version).encode()).hexdigest()}"

    def _commit_buckets(self, df: DataFrame, version: int) -> None:
        name, buckets = self._name(version), self.spark.conf.get("spark.sql.shuffle.partitions")
        location = self.version_path(version).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"CLUSTERED BY (`{self.key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        df.write.insertInto(name, overwrite=True)


class SettlingTable:
    """A table whose rows settle over time, kept in two parts.

    Settled rows never change again: each version appends its own and writes no older ones.
    Pending rows may still change, and each version replaces them. A version counts once its
    pending part is committed, which happens last, so one that broke off is written anew.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.settled = VersionedTable(spark, f"{path.rstrip('/')}/settled")
        self.pending = VersionedTable(spark, f"{path.rstrip('/')}/pending", key)

    def pending_before(self, version: int) -> DataFrame | None:
        """The pending rows that ``version`` starts from."""
        before = self.pending.latest_version(before=version)
        return None if before is None else self.pending.read(before)

    def commit(self, settled: DataFrame, pending: DataFrame, version: int) -> None:
        self.settled.commit(settled, version)
        self.pending.commit(pending, version)

    def read(self) -> DataFrame | None:
        """All rows as of the last version."""
        version = self.pending.latest_version()
        return None if version is None else self.settled.read_all(version).unionByName(self.pending.read(version))
