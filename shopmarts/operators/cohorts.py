"""Cohort retention and lifetime value by acquisition month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import month_diff, round_half_away
from shopmarts.settings import Settings


def cohort_periods(df: DataFrame, cohort: str = "acquisition_cohort", month: str = "order_month_year") -> DataFrame:
    """Calendar months from the acquisition month to the order month (may be negative)."""
    return df.withColumn("period_number", month_diff(F.col(cohort), F.col(month)).cast("bigint"))


def cohort_sizes(stg_customers: DataFrame) -> DataFrame:
    """Customers registered in each month, buyers or not."""
    return (
        stg_customers.where(F.col("acquisition_cohort").isNotNull())
        .groupBy("acquisition_cohort")
        .agg(F.count_distinct("customer_id").alias("cohort_size"))
    )


def cohort_activity(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Buyers, revenue, orders and mean value per cohort and order month (delivered orders)."""
    orders = stg_orders.where(F.col("order_status") == "delivered").select("customer_id", "order_id", "order_month_year", "total_amount")
    joined = orders.join(stg_customers.select("customer_id", "acquisition_cohort"), "customer_id").where(
        F.col("acquisition_cohort").isNotNull()
    )
    return joined.groupBy("acquisition_cohort", "order_month_year").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("total_amount").alias("cohort_revenue"),
        F.count("order_id").alias("cohort_orders"),
        F.avg("total_amount").alias("avg_order_value"),
    )


def cohort_retention(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Share of the cohort active in each month, in percent to 2 decimals.

    Both sides have one row per calendar month (or month pair), so their size
    is bounded by the calendar and the join is cheap at any data volume.
    """
    return activity.join(sizes, "acquisition_cohort").withColumn(
        "retention_rate", round_half_away(F.col("active_customers") / F.col("cohort_size") * 100, 2)
    )


def cohort_cumulative_value(retention: DataFrame) -> DataFrame:
    """Running revenue and active-customer totals per cohort and value per member to date."""
    w = Window.partitionBy("acquisition_cohort").orderBy(F.col("period_number").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return retention.withColumns(
        {
            "cumulative_revenue": F.sum("cohort_revenue").over(w),
            "cumulative_customers": F.sum("active_customers").over(w).cast("bigint"),
        }
    ).withColumn("avg_clv_to_date", round_half_away(F.col("cumulative_revenue") / F.col("cohort_size"), 2))


COHORT_COLUMNS = (
    "acquisition_cohort",
    "period_number",
    "order_month_year",
    "cohort_size",
    "active_customers",
    "cohort_revenue",
    "cohort_orders",
    "avg_order_value",
    "retention_rate",
    "cumulative_revenue",
    "cumulative_customers",
    "avg_clv_to_date",
    "last_updated_at",
)


def cohort_analysis(stg_orders: DataFrame, stg_customers: DataFrame, settings: Settings = Settings()) -> DataFrame:
    activity = cohort_periods(cohort_activity(stg_orders, stg_customers))
    full = cohort_cumulative_value(cohort_retention(activity, cohort_sizes(stg_customers)))
    return full.withColumn("last_updated_at", F.lit(settings.run_ts)).select(*COHORT_COLUMNS)


def cohort_retention_matrix(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """One row per cohort with the retention rate of periods 0..``months``."""
    kept = cohorts.where(F.col("period_number").between(0, months))
    pivoted = kept.groupBy("acquisition_cohort").pivot("period_number", list(range(months + 1))).agg(F.first("retention_rate"))
    sizes = cohorts.groupBy("acquisition_cohort").agg(F.first("cohort_size").alias("cohort_size"))
    out = sizes.join(pivoted, "acquisition_cohort", "left")
    return out.select("acquisition_cohort", "cohort_size", *[F.col(str(k)).alias(f"retention_m{k}") for k in range(months + 1)])


def cohort_repeat_rate(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per cohort: registered customers, buyers and repeat buyers (two or more delivered orders)."""
    per_customer = (
        stg_orders.where(F.col("order_status") == "delivered")
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    members = stg_customers.where(F.col("acquisition_cohort").isNotNull()).select("customer_id", "acquisition_cohort")
    joined = members.join(per_customer, "customer_id", "left")
    out = joined.groupBy("acquisition_cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("_orders") >= 1).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    )
    return out.withColumn(
        "repeat_rate",
        F.when(F.col("buyers") > 0, round_half_away(F.col("repeat_buyers") / F.col("buyers") * 100, 2)),
    )
