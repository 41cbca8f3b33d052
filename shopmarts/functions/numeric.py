"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col, places)


def safe_ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """``num / den`` when ``den`` is positive, else ``default``.

    Spark raises on division by zero under ANSI mode, so every ratio is guarded.
    """
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(den > 0, num / den).otherwise(fallback)
