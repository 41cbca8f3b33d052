"""Distinct buyers and order values over any period, from one small row per day.

Distinct counts and quantiles of days can't be added up, but sketches of them
can be merged.  A day's row stays a few kilobytes however many orders it has,
so figures for any range of dates come without reading orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^12 registers: distinct buyers are off by 1.6% as a rule.
BUYER_BITS = 12
#: Quantiles are off by about 1.3% of all ranks.
VALUE_SIZE = 200
QUARTILES = (0.25, 0.5, 0.75)


def daily_sketches(fct_orders: DataFrame) -> DataFrame:
    """A row per day with delivered orders: their number and revenue, and sketches of buyers and order values.

    Orders without a date are left out; a null buyer or value is in no sketch.
    """
    delivered = fct_orders.where((F.col("order_status") == "delivered") & F.col("order_date").isNotNull())
    return delivered.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.hll_sketch_agg("customer_id", BUYER_BITS).alias("buyers"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), VALUE_SIZE).alias("order_values"),
    )


def _merged() -> list[Column]:
    values = F.kll_merge_agg_double("order_values")
    quartiles = [
        F.when(F.kll_sketch_get_n_double(values) > 0, F.kll_sketch_get_quantile_double(values, F.lit(q))).alias(f"order_value_p{round(100 * q)}")
        for q in QUARTILES
    ]
    return [
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        *quartiles,
    ]


def figures_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row for the days from ``first`` to ``last``, both included."""
    return sketches.where(F.col("order_date").between(F.lit(first), F.lit(last))).agg(*_merged())


def figures_by_period(sketches: DataFrame) -> DataFrame:
    """A row per month, quarter and year: ``period``, ``first_day``, orders, revenue, approximate buyers and quartiles."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("first_day")) for p in ("month", "quarter", "year")))
    return sketches.withColumn("in", F.explode(periods)).groupBy("in.period", "in.first_day").agg(*_merged())
