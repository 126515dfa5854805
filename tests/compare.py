"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["trips", "payments", "customers", "drivers", "vehicles", "locations"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_counter(spark_rows), as_counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark-only {only_spark}\nduckdb-only {only_duck}"
