"""Date and time expressions.

All timestamps are time zone naive. No expression converts a time of day using the session
time zone, so results are the same on every cluster and across daylight saving changes.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_DATE = date(1600, 1, 1)
MAX_DATE = date(9999, 12, 31)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day(value: date) -> Column:
    """Return a date literal."""
    return F.expr(f"date'{value.isoformat()}'")


def days(values: list[date]) -> Column:
    """Return an array literal of dates."""
    return F.array(*map(day, values)).cast("array<date>")


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight at the start of that day."""
    return F.expr(f"timestamp_ntz'{value.isoformat()}'")


def date_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def start_of_day(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return date_of(date_col).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(date_of(timestamp), "yyyy-MM")


def minute_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes} MINUTES")


def floor_time(timestamp: Column | str, step_minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_minutes`` since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return start_of_day(timestamp) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % step_minutes
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def in_month(timestamp: Column | str, reference_date: date) -> Column:
    """Check if ``timestamp`` is in the month of ``reference_date``, using a range to allow pushdown."""
    first_day, last_day = month_bounds(reference_date)
    return (_to_column(timestamp) >= moment(first_day)) & (
        _to_column(timestamp) < moment(last_day + timedelta(days=1))
    )


def month_bounds(reference_date: date) -> tuple[date, date]:
    """Return the first and last day of the month containing ``reference_date``."""
    first_day = reference_date.replace(day=1)
    next_month_start = (first_day + timedelta(days=31)).replace(day=1)
    return first_day, next_month_start - timedelta(days=1)


def month_labels(start_date: date, end_date: date) -> list[str]:
    """Return a ``yyyy-MM`` label for each month from ``start_date`` to ``end_date``, inclusive."""
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indexes]
