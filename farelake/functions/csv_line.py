"""Fields of single CSV lines, and whether they fit their columns.

A field may stand wholly in double quotes, with inner quotes doubled. The ending of a column's name
tells its type (``COLUMN_TYPES``); other columns take any text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Endings of column names: (endings, type, form of the text).
COLUMN_TYPES = [
    (("_id",), "bigint", r"\A-?[0-9]++\z"),
    (("_km", "_amount"), "double", r"\A-?[0-9]++(?:\.[0-9]++)?\z"),
    (("_time", "_timestamp"), "timestamp", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
]


def has_ending(name: Column, endings: tuple[str, ...]) -> Column:
    return F.exists(F.array(*map(F.lit, endings)), lambda e: name.endswith(e))


def well_quoted(line: Column) -> Column:
    """Whether quotes only enclose whole fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def raw_fields(line: Column) -> Column:
    """The fields of a line as they stand there; NULL if it isn't well quoted.

    Most lines have no quotes, and these are split at their commas, which takes a tenth of the time.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))
    return F.when(~line.contains('"'), F.split(line, ",")).when(well_quoted(line), quoted)


def unquoted(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def fits(name: Column, value: Column) -> Column:
    """Whether a value can be stored in a column of this name; an empty one always can."""
    fit = F.when(value == "", True)
    for endings, kind, form in COLUMN_TYPES:
        fit = fit.when(has_ending(name, endings), value.rlike(form) & value.try_cast(kind).isNotNull())
    return fit.otherwise(True)


def typed(name: str, field: Column) -> Column:
    """The value of a field that fits its column; NULL for an empty field."""
    value = unquoted(field)
    for endings, kind, _ in COLUMN_TYPES:
        if name.endswith(endings):
            return value.try_cast(kind)
    return F.when(field != "", value)
