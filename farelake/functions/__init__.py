"""Column expressions shared by every job; all are native Spark expressions (no UDFs)."""

from farelake.functions.calendar import (
    day_of_week,
    hour_of_day,
    minutes_between,
    month_start,
    trip_date,
    trip_month,
    trip_year,
)
from farelake.functions.cleanse import (
    email_domain,
    full_name,
    label_key,
    online_payment_status,
    phone_digits,
    upper_text,
)
from farelake.functions.money import (
    cents,
    from_cents,
    mean_cents,
    ratio_round,
    round_half_away,
)

__all__ = [
    "cents",
    "day_of_week",
    "email_domain",
    "from_cents",
    "full_name",
    "hour_of_day",
    "label_key",
    "mean_cents",
    "minutes_between",
    "month_start",
    "online_payment_status",
    "phone_digits",
    "ratio_round",
    "round_half_away",
    "trip_date",
    "trip_month",
    "trip_year",
    "upper_text",
]
