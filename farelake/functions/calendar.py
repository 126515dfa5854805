"""Calendar fields of timestamps; the session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def trip_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def trip_month(ts: Column | str) -> Column:
    return F.month(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero; negative when end is earlier."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
