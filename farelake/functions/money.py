"""Exact two-decimal arithmetic on double inputs.

Fares, distances and amounts arrive as doubles that stand for two-decimal values. Means and
ratios of such values, rounded half away from zero, must not depend on floating-point noise
or on double rounding, so they are computed on whole cents with 64-bit integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column | str) -> Column:
    """A two-decimal double as whole cents (``BIGINT``); NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.rint(v * 100).cast("long")


def from_cents(value: Column) -> Column:
    """Whole cents back to the nearest double of the two-decimal value."""
    return value.cast("double") / F.lit(100.0)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_half_away(num: Column, den: Column, scale: int = 1) -> Column:
    """``num * scale / den`` rounded to a whole number, half away from zero, exactly.

    NULL when either side is NULL or ``den`` is 0.
    """
    n = num.cast("long")
    d = den.cast("long")
    a = F.abs(n) * F.lit(scale).cast("long")
    b = F.abs(d)
    q = _div(a * 2 + b, b * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast("long")
    return F.when(d != 0, q * sign)


def ratio_round(num_cents: Column, den_cents: Column) -> Column:
    """Ratio of two two-decimal quantities, rounded to 2 places (as double)."""
    return from_cents(round_half_away(num_cents, den_cents, 100))


def mean_cents(sum_cents: Column, count: Column) -> Column:
    """Mean of two-decimal values from their cent sum and count, rounded to 2 places."""
    return from_cents(round_half_away(sum_cents, count, 1))


def percent_round(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 places, NULL when ``whole`` is 0 or NULL."""
    return from_cents(round_half_away(part, whole, 10000))
