"""Calendar expressions used by the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_start(day: Column) -> Column:
    """1 January of the day's year, as a date (the analyses' ``year``)."""
    return F.trunc(day, "year")


def month_start(day: Column) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(day, "month")


def calendar_years_between(start: Column, end: Column) -> Column:
    """Year boundaries crossed from ``start`` to ``end``: 31 Dec to 1 Jan is one."""
    return (F.year(end) - F.year(start)).cast("int")


def outside_year(day: Column, year: int | None) -> Column:
    """True when ``day`` is not in calendar ``year``.

    Written as a date range, not ``year(day) <> y``, so the comparison reaches the
    Parquet scan as a pushed filter.
    """
    if year is None:
        return day.isNotNull()
    first = F.lit(dt.date(year, 1, 1))
    after = F.lit(dt.date(year + 1, 1, 1))
    return (day < first) | (day >= after)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.datediff(end, start)
