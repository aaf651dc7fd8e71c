"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def within_utc_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    start = datetime.combine(start_date, time.min, UTC)
    end = datetime.combine(end_date + timedelta(days=1), time.min, UTC)
    return (timestamp >= start) & (timestamp < end)
