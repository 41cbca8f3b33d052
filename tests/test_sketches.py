"""Figures from merged daily sketches against exact ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmarts.operators import sketches
from shopmarts.plans import jobs
from tests.conftest import data_dir

ORDERS = "order_date date, order_status string, customer_id bigint, total_amount double"


def test_small_periods_are_exact(spark):
    day = dt.date(2024, 1, 31)
    rows = [
        (day, "delivered", 1, 10.0), (day, "delivered", 1, 20.0), (day, "delivered", None, None), (day, "cancelled", 9, 99.0),
        (dt.date(2024, 2, 1), "delivered", 1, 30.0), (dt.date(2024, 2, 1), "delivered", 2, 40.0), (None, "delivered", 3, 5.0),
        (dt.date(2025, 5, 5), "delivered", None, None),
    ]
    daily = sketches.daily_sketches(spark.createDataFrame(rows, ORDERS))
    found = {(r.period, str(r.first_day)): tuple(r)[2:] for r in sketches.figures_by_period(daily).collect()}
    assert found["month", "2024-01-01"] == (3, 30.0, 1, 10.0, 10.0, 20.0)
    assert found["quarter", "2024-01-01"] == found["year", "2024-01-01"] == (5, 100.0, 2, 10.0, 20.0, 30.0)
    assert found["year", "2025-01-01"] == (1, None, 0, None, None, None)
    assert tuple(sketches.figures_between(daily, day, day).first()) == found["month", "2024-01-01"]
    assert sketches.figures_between(daily, dt.date(2023, 1, 1), dt.date(2023, 2, 1)).first().orders is None


def test_error_of_every_period(spark):
    fct = jobs.marts(spark, data_dir("sf0.01")).fct_orders.where("order_status = 'delivered' and order_date is not null").select("order_date", "customer_id", "total_amount").cache()
    for r in jobs.buyers_by_period(spark, data_dir("sf0.01")).where("period = 'year'").collect():
        inside = fct.where(F.trunc("order_date", r.period) == F.lit(r.first_day))
        below = [F.avg((F.col("total_amount") <= v).cast("double")) for v in (r.order_value_p25, r.order_value_p50, r.order_value_p75)]
        orders, buyers, *ranks = inside.agg(F.count("*"), F.count_distinct("customer_id"), *below).first()
        assert r.orders == orders and abs(r.approx_buyers - buyers) <= 0.05 * buyers + 1
        assert all(abs(rank - q) <= 0.03 + 1 / orders for rank, q in zip(ranks, sketches.QUARTILES))
