"""Reusable DataFrame operators. Each takes and returns DataFrames and never collects rows."""

from farelake.operators.asof import as_of_join
from farelake.operators.latest import best_row, latest_per_key, order_desc
from farelake.operators.rank import global_rank
from farelake.operators.upsert import (
    create_or_upsert,
    guarded_upsert,
    high_water_filter,
    replace_by_key,
)

__all__ = [
    "as_of_join",
    "best_row",
    "create_or_upsert",
    "global_rank",
    "guarded_upsert",
    "high_water_filter",
    "latest_per_key",
    "order_desc",
    "replace_by_key",
]
