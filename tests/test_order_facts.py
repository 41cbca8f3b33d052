from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmarts.operators import orders, staging

ORDERS = "order_id long, customer_id long, order_date date, order_status string, total_amount double, shipping_cost double, tax_amount double"


def test_daily_summary_does_not_compute_segments(spark):
    raw = [(i, 7, dt.date(2024, 1, day), "delivered", 10.0, 1.0, 1.0) for i, day in ((1, 2), (2, 2), (3, 5))]
    lines = spark.createDataFrame([(i, 1, 2, 8.0) for i in (1, 2, 3)], "order_id long, product_id long, quantity long, total_price double")
    products = spark.createDataFrame([(1, 3.0)], "product_id long, cost double")
    # Fails as soon as a segment is computed.
    segment = F.raise_error(F.concat(F.lit("segment of "), F.col("customer_id"))).cast("string")
    customers = spark.createDataFrame([(7,), (7,)], "customer_id long").dropDuplicates(["customer_id"])
    customers = customers.select("customer_id", segment.alias("customer_segment"), F.lit(None).cast("date").alias("acquisition_cohort"))
    facts = orders.fct_orders(staging.clean_orders(spark.createDataFrame(raw, ORDERS)), lines, products, customers)
    days = orders.daily_sales_summary(facts).orderBy("date").collect()
    assert [(d.total_orders, d.new_customers, d.returning_customers, d.total_profit) for d in days] == [(2, 1, 1, 4.0), (1, 0, 1, 2.0)]
