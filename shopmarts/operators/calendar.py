"""Date spines and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import month_diff, quarter_diff, sunday_week_of_year, week_diff, year_diff

PARTS = ("day", "week", "month", "quarter", "year")


def _count(part: str, start: Column, end: Column) -> Column:
    return {
        "day": F.datediff(end, start),
        "week": week_diff(start, end),
        "month": month_diff(start, end),
        "quarter": quarter_diff(start, end),
        "year": year_diff(start, end),
    }[part]


def _step(part: str, start: Column, i: Column) -> Column:
    return {
        "day": F.date_add(start, i.cast("int")),
        "week": F.date_add(start, (i * 7).cast("int")),
        "month": F.add_months(start, i.cast("int")),
        "quarter": F.add_months(start, (i * 3).cast("int")),
        "year": F.add_months(start, (i * 12).cast("int")),
    }[part]


def date_spines(bounds: DataFrame, parts=PARTS) -> DataFrame:
    """Spines for each part from a one-row DataFrame with DATE columns ``start`` and ``end``.

    For a part, ``n`` counts the part boundaries between the bounds and the
    spine is ``start + i parts`` for ``i`` in ``0..n``, so a coarse spine can
    pass ``end``; a negative ``n`` gives no rows.  Month steps keep the day of
    month, clipped to the month's end.
    """
    per_part = bounds.select(
        F.explode(F.array(*[F.struct(F.lit(p).alias("part"), _count(p, F.col("start"), F.col("end")).cast("bigint").alias("n")) for p in parts])).alias("_p"),
        "start",
    ).select("_p.part", "_p.n", "start")
    expanded = per_part.where(F.col("n") >= 0).withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n"))))
    day = None
    for p in parts:
        e = _step(p, F.col("start"), F.col("i"))
        day = F.when(F.col("part") == p, e) if day is None else day.when(F.col("part") == p, e)
    return expanded.select("part", day.alias("date_day"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, part: str = "day") -> DataFrame:
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return date_spines(bounds, (part,)).select("date_day")


def dim_date(spark: SparkSession, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Calendar attributes for each day; Sunday is day 1 and starts the week."""
    return with_calendar(date_spine(spark, start, end))


def dim_date_for_orders(orders: DataFrame) -> DataFrame:
    """Calendar attributes for each day from the first to the last order date; no rows without order dates."""
    bounds = orders.agg(F.min("order_date").alias("start"), F.max("order_date").alias("end"))
    return with_calendar(date_spines(bounds, ("day",)))


def with_calendar(days: DataFrame) -> DataFrame:
    """The calendar attributes of each ``date_day``."""
    d = F.col("date_day")
    return days.select(
        "date_day",
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        sunday_week_of_year(d).cast("bigint").alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("fiscal_quarter"),
    )
