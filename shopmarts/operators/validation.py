"""Row validation with quarantine: each failing row keeps its first failed rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import strip_ws
from shopmarts.settings import ORDER_STATUSES


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def order_rules(customer_known: Column) -> list[tuple[str, Column]]:
    status = F.lower(strip_ws("order_status"))
    return [
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", ~customer_known),
        ("null_order_date", F.col("order_date").isNull()),
        ("bad_status", status.isNull() | ~status.isin(list(ORDER_STATUSES))),
        ("bad_amount", F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
    ]


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct order rows with ``reason`` = first failed rule (NULL when the row passes)."""
    rows = orders.dropDuplicates(["order_id", "ingested_at"])
    known = customers.select(F.col("customer_id").alias("_known_id")).distinct()
    joined = rows.join(known, F.col("customer_id") == F.col("_known_id"), "left")
    return joined.withColumn("reason", first_failure(order_rules(F.col("_known_id").isNotNull()))).drop("_known_id")


def line_rules(order_known: Column, product_known: Column) -> list[tuple[str, Column]]:
    return [
        ("unknown_order", ~order_known),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", ~product_known),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("null_total", F.col("total_price").isNull()),
    ]


def validate_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with ``reason`` = first failed rule (NULL when the line passes)."""
    rows = lines.dropDuplicates(["order_item_id"])
    known_orders = orders.select(F.col("order_id").alias("_order_key")).distinct()
    known_products = products.select(F.col("product_id").alias("_product_key")).distinct()
    joined = rows.join(known_orders, F.col("order_id") == F.col("_order_key"), "left").join(
        known_products, F.col("product_id") == F.col("_product_key"), "left"
    )
    reason = first_failure(line_rules(F.col("_order_key").isNotNull(), F.col("_product_key").isNotNull()))
    return joined.withColumn("reason", reason).drop("_order_key", "_product_key")
