"""Arithmetic on calendar months and days."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_index(day: Column) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def subtract_months(day: date, months: int) -> date:
    """Subtract `months` from a date (add if negative), mapping month ends to month ends."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    days_in_month = calendar.monthrange(year, month + 1)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return date(
        year, month + 1, days_in_month if is_month_end else min(day.day, days_in_month)
    )


def to_utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )
