"""Order fact and delivered sales trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import round_half_away, safe_ratio
from shopmarts.operators.ranking import numbered
from shopmarts.operators.staging import STG_ORDER_COLUMNS
from shopmarts.settings import Settings

FACT_COLUMNS = STG_ORDER_COLUMNS + (
    "customer_segment",
    "acquisition_cohort",
    "total_items",
    "total_quantity",
    "unique_products",
    "total_cost",
    "total_profit",
    "customer_order_sequence",
)


def order_line_totals(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per order: lines with a catalogued product, units, distinct products,
    cost at current unit cost, and revenue from the stated line totals.

    Lines are aggregated to one row per order before the order join, so the
    join pairs one row with one row.
    """
    matched = stg_items.select("order_id", "product_id", "quantity", "total_price").join(
        stg_products.select("product_id", "cost"), "product_id"
    )
    return matched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("product_id").alias("unique_products"),
        F.sum(F.col("quantity") * F.col("cost")).alias("total_cost"),
        F.sum("total_price").alias("_line_revenue"),
    )


def order_sequence(df: DataFrame, out: str = "customer_order_sequence", customers: DataFrame | None = None) -> DataFrame:
    """Number each customer's orders by date then order id; NULL customers share one sequence.

    The columns of ``customers`` are added to their orders.
    """
    return numbered(df, "customer_id", ("order_date", "order_id"), out, about=customers)


def fct_orders(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per order with at least one catalogued line, any status.

    Customers are joined after the orders are stored for numbering, so that a
    report which uses neither segment nor cohort doesn't compute them.
    """
    totals = order_line_totals(stg_items, stg_products)
    orders = stg_orders.select(*STG_ORDER_COLUMNS).join(totals, "order_id")
    orders = orders.withColumn("total_profit", F.col("_line_revenue") - F.col("total_cost")).drop("_line_revenue")
    customers = dim_customers.select("customer_id", "customer_segment", "acquisition_cohort")
    return order_sequence(orders, customers=customers).select(*FACT_COLUMNS)


DAILY_METRIC_COLUMNS = (
    "date",
    "total_orders",
    "unique_customers",
    "total_revenue",
    "product_revenue",
    "shipping_revenue",
    "tax_revenue",
    "avg_order_value",
    "new_customers",
    "returning_customers",
    "total_items_sold",
    "total_quantity_sold",
    "total_profit",
    "profit_margin_percentage",
)
TREND_COLUMNS = ("revenue_7day_avg", "orders_7day_avg", "prev_day_revenue", "prev_week_revenue", "last_updated_at")


def daily_sales_metrics(fct: DataFrame) -> DataFrame:
    """Daily delivered orders, buyers, revenue split, new and returning buyers, units and profit.

    Rows are first combined per (day, customer), which turns the distinct
    buyer counts into plain counts on the second step and avoids expanding
    every row once per distinct aggregate.
    """
    d = fct.where(F.col("order_status") == "delivered")
    per_buyer = d.groupBy(F.col("order_date").alias("date"), "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_revenue_n"),
        F.sum("product_amount").alias("_product"),
        F.sum("shipping_cost").alias("_shipping"),
        F.sum("tax_amount").alias("_tax"),
        F.sum("total_items").alias("_items"),
        F.sum("total_quantity").alias("_quantity"),
        F.sum("total_profit").alias("_profit"),
        F.max(F.col("customer_order_sequence") == 1).alias("_new"),
        F.max(F.col("customer_order_sequence") > 1).alias("_returning"),
    )
    known = F.col("customer_id").isNotNull()
    daily = per_buyer.groupBy("date").agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("_revenue").alias("total_revenue"),
        F.sum("_product").alias("product_revenue"),
        F.sum("_shipping").alias("shipping_revenue"),
        F.sum("_tax").alias("tax_revenue"),
        F.sum("_revenue_n").alias("_revenue_n"),
        F.count_if(known & F.col("_new")).alias("new_customers"),
        F.count_if(known & F.col("_returning")).alias("returning_customers"),
        F.sum("_items").cast("bigint").alias("total_items_sold"),
        F.sum("_quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("_profit").alias("total_profit"),
    )
    return daily.withColumns(
        {
            "avg_order_value": safe_ratio(F.col("total_revenue"), F.col("_revenue_n").cast("double")),
            "profit_margin_percentage": F.when(
                F.col("total_revenue") > 0, round_half_away(F.col("total_profit") / F.col("total_revenue") * 100, 2)
            ).otherwise(F.lit(0.0)),
        }
    ).select(*DAILY_METRIC_COLUMNS)


def moving_averages(daily: DataFrame, cols=("total_revenue", "total_orders"), rows: int = 7, names=("revenue_7day_avg", "orders_7day_avg")) -> DataFrame:
    """Mean over this and up to ``rows - 1`` earlier rows by date."""
    trailing = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.withColumns({n: F.avg(c).over(trailing) for c, n in zip(cols, names)})


def lagged_revenue(daily: DataFrame, offsets=(1, 7), names=("prev_day_revenue", "prev_week_revenue")) -> DataFrame:
    """Revenue a given number of rows earlier by date (NULL before the first)."""
    w = Window.orderBy("date")
    return daily.withColumns({n: F.lag("total_revenue", k).over(w) for k, n in zip(offsets, names)})


def with_trends(daily: DataFrame, settings: Settings = Settings(), rows: int = 7) -> DataFrame:
    """Trailing means over this and up to ``rows - 1`` earlier rows, and the
    revenue 1 and ``rows`` rows earlier.  Rows, not calendar days: a day
    without sales has no row.  One row per day, so the unpartitioned window
    sees a calendar-bounded input whatever the data size."""
    trended = lagged_revenue(moving_averages(daily, rows=rows), offsets=(1, rows))
    return trended.withColumn("last_updated_at", F.lit(settings.run_ts))


def daily_sales_summary(fct: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return with_trends(daily_sales_metrics(fct), settings).select(*DAILY_METRIC_COLUMNS, *TREND_COLUMNS)


def monthly_sales_summary(fct: DataFrame) -> DataFrame:
    """Monthly delivered sales; rows with an undated raw order form one NULL month."""
    d = fct.where(F.col("order_status") == "delivered")
    per_buyer = d.groupBy("order_month_year", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_revenue_n"),
        F.sum("total_profit").alias("_profit"),
        F.max(F.col("customer_order_sequence") == 1).alias("_new"),
    )
    known = F.col("customer_id").isNotNull()
    return per_buyer.groupBy("order_month_year").agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("_revenue").alias("total_revenue"),
        F.sum("_profit").alias("total_profit"),
        safe_ratio(F.sum("_revenue"), F.sum("_revenue_n").cast("double")).alias("avg_order_value"),
        F.count_if(known & F.col("_new")).alias("new_customers"),
    )


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders, revenue and new customers per day in two daily summaries; NULL where one lacks the day."""
    shown = {"orders": "total_orders", "revenue": "total_revenue", "new_customers": "new_customers"}

    def side(daily: DataFrame, name: str) -> DataFrame:
        return daily.select("date", *(F.col(c).alias(f"{out}_{name}") for out, c in shown.items()))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    return both.groupBy("date").agg(*(F.max(f"{out}_{name}").alias(f"{out}_{name}") for out in shown for name in ("before", "after")))
