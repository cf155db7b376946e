"""Column-level cleaning and date helpers; every function maps Column -> Column."""

from transitlake.functions.cleaning import (
    coerce_numeric,
    drop_null_tokens,
    normalize_bound,
    parse_date,
    parse_time,
    trim_text,
)
from transitlake.functions.dates import date_bounds, month_start

__all__ = [
    "coerce_numeric",
    "date_bounds",
    "drop_null_tokens",
    "month_start",
    "normalize_bound",
    "parse_date",
    "parse_time",
    "trim_text",
]
