"""Profiles of the landing area: restatements, arrival lag, orphans and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import first_of_month, strip_ws
from shopmarts.settings import Settings


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Orders with two or more distinct rows: first and current status and whether the date moved."""
    versions = orders.dropDuplicates(["order_id", "ingested_at"])
    per_order = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("ingested_at", "order_status", "order_date"), "ingested_at").alias("_first"),
        F.max_by(F.struct("ingested_at", "order_status", "order_date"), "ingested_at").alias("_last"),
    )
    return per_order.where(F.col("versions") >= 2).select(
        "order_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("_first.ingested_at").alias("first_ingested_at"),
        F.col("_last.ingested_at").alias("last_ingested_at"),
        F.lower(strip_ws(F.col("_first.order_status"))).alias("first_status"),
        F.lower(strip_ws(F.col("_last.order_status"))).alias("last_status"),
        (~F.col("_first.order_date").eqNullSafe(F.col("_last.order_date"))).alias("date_changed"),
    )


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """Distinct order rows by order month and arrival-lag bucket."""
    rows = orders.where(F.col("order_date").isNotNull()).dropDuplicates(["order_id", "ingested_at"])
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    bucket = (
        F.when(lag < 0, "early").when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+")
    )
    return (
        rows.select(first_of_month(F.col("order_date")).alias("order_month"), bucket.alias("lag_bucket"), "order_id")
        .groupBy("order_month", "lag_bucket")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("order_count"))
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order, customer) pairs whose non-NULL customer has no account, with landed row counts."""
    known = customers.select("customer_id").distinct()
    pairs = orders.where(F.col("customer_id").isNotNull()).groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    return pairs.join(known, "customer_id", "left_anti").select("order_id", "customer_id", "row_count")


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order never arrived (copies once)."""
    known = orders.select("order_id").distinct()
    return (
        lines.dropDuplicates(["order_item_id"])
        .join(known, "order_id", "left_anti")
        .select("order_item_id", "order_id", "product_id", "total_price", "ingested_at")
    )


def source_freshness(tables: dict[str, tuple[DataFrame, str]], settings: Settings = Settings()) -> DataFrame:
    """Row count, newest arrival and its age in days at ``as_of`` for each table.

    ``tables`` maps a name to (DataFrame, arrival column).
    """
    frames = []
    for name, (df, col) in tables.items():
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.max(col).alias("newest_at")).select(
                F.lit(name).alias("table_name"), "row_count", "newest_at"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("age_days", F.datediff(F.lit(settings.as_of), F.to_date("newest_at")).cast("bigint"))
