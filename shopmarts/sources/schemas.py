"""Declared schemas of the landing tables.

The raw exports are loaded with these types; every column is nullable
because keys and references are checked by tests, not enforced on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_ACCOUNTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("tax_amount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

JOB_RUNS = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("materialization", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time_seconds", T.DoubleType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("bytes_processed", T.LongType()),
        T.StructField("slot_time_ms", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LANDING_SCHEMAS = {
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "job_runs": JOB_RUNS,
}
