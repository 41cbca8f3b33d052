"""Calendar arithmetic on DATE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(col: Column) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(col, "month")


def year_diff(start: Column, end: Column) -> Column:
    return F.year(end) - F.year(start)


def month_diff(start: Column, end: Column) -> Column:
    """Calendar month boundaries crossed: 31 Jan to 1 Feb is 1."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def quarter_diff(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)) * 4 + (F.quarter(end) - F.quarter(start))


def week_diff(start: Column, end: Column) -> Column:
    """Sunday-starting week boundaries crossed between two dates."""

    def week_start(d: Column) -> Column:
        return F.date_sub(d, F.dayofweek(d) - 1)

    return F.floor(F.datediff(week_start(end), week_start(start)) / 7)


def sunday_week_of_year(col: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0 (``weekofyear`` is ISO
    and differs).
    """
    return F.floor((F.dayofyear(col) + 7 - F.dayofweek(col)) / 7)
