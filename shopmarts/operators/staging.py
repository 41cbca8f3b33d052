"""Staging: de-duplicate and normalise the raw exports.

Every function is a narrow projection after one keyed aggregation that
removes repeated deliveries; the aggregation combines map-side, so a key
with many copies never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import first_of_month, price_tier, round_half_away, strip_ws
from shopmarts.settings import LINE_TOTAL_TOLERANCE, PRICE_TIER_BOUNDS, Settings


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key where rows sharing the key are identical copies."""
    return df.dropDuplicates([key])


def latest_by_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the largest ``version_col`` per key.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so restated or re-delivered keys cost one row each.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def stg_customers(customers: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Clean customer accounts: normalised e-mail, names and places, full name,
    registration date, tenure in days and acquisition month."""
    c = distinct_by_key(customers, "customer_id")
    first = strip_ws("first_name")
    last = strip_ws("last_name")
    created = F.to_date("created_at")
    return c.select(
        "customer_id",
        F.lower(strip_ws("email")).alias("email"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        F.col("phone"),
        F.upper(strip_ws("city")).alias("city"),
        F.upper(strip_ws("state")).alias("state"),
        F.upper(strip_ws("country")).alias("country"),
        created.alias("customer_created_at"),
        F.datediff(F.lit(settings.as_of), created).cast("bigint").alias("days_since_registration"),
        first_of_month(created).alias("acquisition_cohort"),
    )


def clean_orders(orders: DataFrame, settings: Settings = Settings(), kept: tuple[str, ...] = ()) -> DataFrame:
    """Apply the order cleaning rules row by row (no de-duplication).

    A NULL date becomes ``as_of`` while the date parts still read the raw
    column and stay NULL; shipping and tax default to 0, the total does not.
    Columns ``kept`` stay as they are.
    """
    raw_date = F.col("order_date")
    shipping = F.coalesce(F.col("shipping_cost"), F.lit(0.0))
    tax = F.coalesce(F.col("tax_amount"), F.lit(0.0))
    return orders.select(
        "order_id",
        "customer_id",
        F.coalesce(raw_date, F.lit(settings.as_of)).alias("order_date"),
        F.lower(strip_ws("order_status")).alias("order_status"),
        F.col("total_amount"),
        shipping.alias("shipping_cost"),
        tax.alias("tax_amount"),
        (F.col("total_amount") - shipping - tax).alias("product_amount"),
        F.year(raw_date).cast("bigint").alias("order_year"),
        F.month(raw_date).cast("bigint").alias("order_month"),
        F.quarter(raw_date).cast("bigint").alias("order_quarter"),
        first_of_month(raw_date).alias("order_month_year"),
        *kept,
    )


def order_versions(orders: DataFrame, instants: Sequence) -> DataFrame:
    """The versions of each order that were current at one of the ascending ``instants``.

    Rows count from the first instant after their arrival, ``_since``, until
    ``_until``, the instant at which a newer version takes their place (NULL:
    none does); both are positions in ``instants``.  An instant None comes
    after all arrivals.  Copies and versions between two instants are dropped
    before the shuffle, so an order has at most one row per instant.
    """
    missed = F.filter(F.array(*(F.lit(at) for at in instants if at is not None)), lambda at: at <= F.col("ingested_at"))
    others = [c for c in orders.columns if c != "order_id"]
    latest = (
        orders.withColumn("_since", F.size(missed))
        .where(F.col("_since") < len(instants))
        .groupBy("order_id", "_since")
        .agg(F.max_by(F.struct(*others), F.col("ingested_at")).alias("_latest"))
    )
    until = F.lead("_since").over(Window.partitionBy("order_id").orderBy("_since"))
    return latest.select("order_id", "_latest.*", "_since", until.alias("_until"))


def versions_at(versions: DataFrame, position: int) -> DataFrame:
    """The current version of each order at one instant of ``order_versions``."""
    return versions.where((F.col("_since") <= position) & (F.col("_until").isNull() | (F.col("_until") > position))).drop("_since", "_until")


def dated_by_run(stg_orders: DataFrame, settings: Settings) -> DataFrame:
    """Cleaned orders of another run as this run sees them: undated ones carry its date."""
    return stg_orders.withColumn("order_date", F.when(F.col("order_month_year").isNull(), F.lit(settings.as_of)).otherwise(F.col("order_date")))


STG_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "total_amount",
    "shipping_cost",
    "tax_amount",
    "product_amount",
    "order_year",
    "order_month",
    "order_quarter",
    "order_month_year",
)


def stg_orders(orders: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Current version of each order (latest ``ingested_at``), cleaned."""
    return clean_orders(latest_by_key(orders, "order_id", "ingested_at"), settings)


def stg_order_items(lines: DataFrame, tolerance: float = LINE_TOTAL_TOLERANCE) -> DataFrame:
    """Order lines with a recomputed total and a discrepancy flag."""
    calc = (F.col("quantity") * F.col("unit_price")).cast("double")
    diff = F.abs(F.col("total_price") - calc)
    return distinct_by_key(lines, "order_item_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_price",
        calc.alias("calculated_total_price"),
        F.coalesce(diff > tolerance, F.lit(False)).alias("price_discrepancy_flag"),
    )


def product_margins(price: Column, cost: Column) -> tuple[Column, Column]:
    """Margin amount and margin percentage of price (2 decimals, 0 unless price > 0)."""
    amount = price - cost
    pct = F.when(price > 0, round_half_away((price - cost) / price * 100, 2)).otherwise(F.lit(0.0))
    return amount, pct


def stg_products(products: DataFrame, bounds=PRICE_TIER_BOUNDS) -> DataFrame:
    """Clean catalogue with margins and price tier."""
    amount, pct = product_margins(F.col("price"), F.col("cost"))
    return products.select(
        "product_id",
        strip_ws("product_name").alias("product_name"),
        strip_ws("category").alias("category"),
        strip_ws("brand").alias("brand"),
        "price",
        "cost",
        amount.alias("margin_amount"),
        pct.alias("margin_percentage"),
        price_tier(F.col("price"), bounds).alias("price_tier"),
    )
