"""Date helpers for reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FROM = "2024-01-01"
DEFAULT_TO = "2024-12-31"


def month_start(c: Column) -> Column:
    """First day of the date's month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(c, "month")


def date_bounds(date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> tuple[dt.date, dt.date]:
    """Parse inclusive ISO ``yyyy-MM-dd`` bounds; raises ValueError on a malformed date."""
    lo = dt.date.fromisoformat(date_from)
    hi = dt.date.fromisoformat(date_to)
    return lo, hi


def in_date_range(c: Column, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> Column:
    """``from <= date <= to`` with typed literals, so Parquet scans receive the filter."""
    lo, hi = date_bounds(date_from, date_to)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def is_clock_time(c: Column) -> Column:
    """Whether the text is a time of day as ``HH:mm:ss``; false for NULL."""
    return F.coalesce(c.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), F.lit(False))


def wall_seconds(date: Column, time: Column) -> Column:
    """A date and its ``HH:mm:ss`` time as wall-clock seconds since 1970, in no time zone."""
    hour, minute, second = (F.substring(time, k, 2).cast("int") for k in (1, 4, 7))
    return F.unix_date(date).cast("long") * 86400 + hour * 3600 + minute * 60 + second


def wall_clock(seconds: Column) -> Column:
    """The moment of :func:`wall_seconds` as a timestamp without time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
