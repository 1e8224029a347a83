"""Calendar arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract the calendar year, quarter and month, plus the ISO week and weekday (Monday is 1)."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "day_of_week": F.weekday(date) + 1,
    }


def month_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def timestamp_ntz_literal(time: datetime.date) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret a datetime in the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00:00."""
    since_epoch = time - timestamp_ntz_literal(datetime.date(1970, 1, 1))
    return (since_epoch.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def time_text(time: Column) -> Column:
    """Format a TIMESTAMP_NTZ as yyyy-mm-dd hh:mm:ss, avoiding the DST shift of ``date_format``."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_utc_midnight(date: Column) -> Column:
    """Format a date as an ISO 8601 timestamp at midnight UTC."""
    return F.concat(date.cast("string"), F.lit("T00:00:00Z"))
