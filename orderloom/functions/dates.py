"""Date arithmetic. A month is always represented by its first day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, months_between, trunc, unix_micros

_MICROS_PER_HOUR = 3_600_000_000


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike `lit`, this also handles null and years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from the month `start` to the month `end`."""
    return months_between(end, start).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional days of 86,400 seconds."""
    return (unix_micros(end) - unix_micros(start)) / (24 * _MICROS_PER_HOUR)
