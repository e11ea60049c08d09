"""Day arithmetic on UTC timestamps, written as ranges so filters reach the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_start(day: str | dt.date, minus_days: int = 0) -> Column:
    """Literal timestamp of 00:00 UTC, ``minus_days`` before ``day``."""
    d = as_date(day) - dt.timedelta(days=minus_days)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def on_day(ts: Column, day: str | dt.date) -> Column:
    """``ts`` falls on the UTC calendar date ``day`` (a half-open range)."""
    return (ts >= day_start(day)) & (ts < day_start(day, -1))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; sessions run in UTC."""
    return F.to_date(ts)
