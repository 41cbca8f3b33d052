"""Customer analytics: order history, RFM scores, segments and the customer dimension.

Orders are aggregated per customer before any join, so the join with the
customer table pairs one row with one row and a very active buyer costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts import settings as S
from shopmarts.functions import rfm_score, round_half_away, segment_of
from shopmarts.operators.ranking import numbered
from shopmarts.settings import Settings


def delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == "delivered")


def delivered_customer_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Delivered orders of known customers, numbered per customer by date then id."""
    known = stg_customers.select("customer_id", "acquisition_cohort")
    rows = delivered(stg_orders).select("customer_id", "order_id", "order_date", "total_amount", "order_month_year")
    joined = rows.join(known, "customer_id")
    return numbered(joined, "customer_id", ("order_date", "order_id"), "order_number").select(
        "customer_id", "order_id", "order_date", "total_amount", "order_month_year", "acquisition_cohort", "order_number"
    )


def customer_order_metrics(orders: DataFrame, keys=("customer_id",), settings: Settings = Settings()) -> DataFrame:
    """Order count, revenue, mean value, first and last date and recency per key.

    Orders are unique per ``order_id`` after staging, so the distinct order
    count is a plain count.
    """
    return orders.groupBy(*keys).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn("days_since_last_order", F.datediff(F.lit(settings.as_of), F.col("last_order_date")).cast("bigint"))


def rfm_scores(df: DataFrame, recency: str = "days_since_last_order", frequency: str = "total_orders", monetary: str = "total_revenue") -> DataFrame:
    return df.withColumns(
        {
            "recency_score": rfm_score(F.col(recency), S.RECENCY_DAYS_MAX, higher_is_better=False),
            "frequency_score": rfm_score(F.col(frequency), S.FREQUENCY_ORDERS_MIN),
            "monetary_score": rfm_score(F.col(monetary), S.MONETARY_REVENUE_MIN),
        }
    )


def rfm_segments(df: DataFrame, r: str = "recency_score", f: str = "frequency_score", m: str = "monetary_score") -> DataFrame:
    return df.withColumn("customer_segment", segment_of(F.col(r), F.col(f), F.col(m)))


def estimated_clv(revenue: Column, first: Column, last: Column) -> Column:
    """Revenue annualised over the span from first to last order (2 decimals);
    the unrounded revenue when the span is 0."""
    span = F.datediff(last, first)
    return F.when(span > 0, round_half_away(revenue / span * 365, 2)).otherwise(revenue)


HISTORY_COLUMNS = (
    "customer_id",
    "acquisition_cohort",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "estimated_clv",
    "customer_segment",
)


def int_customer_order_history(stg_orders: DataFrame, stg_customers: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One scored and segmented row per customer with delivered orders."""
    metrics = customer_order_metrics(delivered(stg_orders), settings=settings)
    known = stg_customers.select("customer_id", "acquisition_cohort")
    scored = rfm_segments(rfm_scores(metrics.join(known, "customer_id")))
    return scored.withColumn(
        "estimated_clv", estimated_clv(F.col("total_revenue"), F.col("first_order_date"), F.col("last_order_date"))
    ).select(*HISTORY_COLUMNS)


DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "full_name",
    "first_name",
    "last_name",
    "city",
    "state",
    "country",
    "customer_created_at",
    "acquisition_cohort",
    "days_since_registration",
    "lifetime_orders",
    "lifetime_revenue",
    "avg_order_value",
    "customer_segment",
    "estimated_clv",
    "last_updated_at",
)


def dim_customers(stg_customers: DataFrame, history: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every customer with lifetime metrics; non-buyers get zeros and 'No Orders'."""
    h = history.select(
        "customer_id",
        F.col("total_orders").alias("_orders"),
        F.col("total_revenue").alias("_revenue"),
        F.col("avg_order_value").alias("_aov"),
        F.col("customer_segment").alias("_segment"),
        F.col("estimated_clv").alias("_clv"),
    )
    return (
        stg_customers.join(h, "customer_id", "left")
        .select(
            "customer_id",
            "email",
            "full_name",
            "first_name",
            "last_name",
            "city",
            "state",
            "country",
            "customer_created_at",
            "acquisition_cohort",
            "days_since_registration",
            F.coalesce("_orders", F.lit(0)).cast("bigint").alias("lifetime_orders"),
            F.coalesce("_revenue", F.lit(0.0)).alias("lifetime_revenue"),
            F.coalesce("_aov", F.lit(0.0)).alias("avg_order_value"),
            F.coalesce("_segment", F.lit(S.NO_ORDERS_SEGMENT)).alias("customer_segment"),
            F.coalesce("_clv", F.lit(0.0)).alias("estimated_clv"),
            F.lit(settings.run_ts).alias("last_updated_at"),
        )
    )


def exact_quantiles(df: DataFrame, key: str, value: str, quantiles=(0.25, 0.5, 0.75), id_col: str = "customer_id") -> DataFrame:
    """Exact discrete quantiles per group: the smallest value ``v`` such that at
    least ``q * n`` of the group's ``n`` values are ``<= v``.

    Rows are numbered by value without collecting a group on one task; only
    the rows at the wanted positions are kept.
    """
    places = numbered(df.select(key, value, id_col), key, (value, id_col), "_pos", total="_n")
    targets = F.array(*[F.greatest(F.lit(1), F.ceil(F.col("_n") * q)).cast("bigint") for q in quantiles])
    picked = places.select(key, value, F.posexplode(targets).alias("_qi", "_want"), "_pos").where(F.col("_pos") == F.col("_want"))
    return picked.groupBy(key).pivot("_qi", list(range(len(quantiles)))).agg(F.first(value))


def customer_segments(dim: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Size, value, spread and recent sign-ups of each segment ('No Orders' excluded)."""
    buyers = dim.where(F.col("customer_segment") != S.NO_ORDERS_SEGMENT)
    q = F.percentile_approx("lifetime_revenue", [0.25, 0.5, 0.75], settings.approx_accuracy)
    return (
        buyers.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("lifetime_revenue").alias("total_revenue"),
            F.avg("lifetime_revenue").alias("avg_revenue_per_customer"),
            F.avg("lifetime_orders").alias("avg_orders_per_customer"),
            F.avg("avg_order_value").alias("avg_order_value"),
            F.avg("estimated_clv").alias("avg_estimated_clv"),
            F.min("lifetime_revenue").alias("min_revenue"),
            F.max("lifetime_revenue").alias("max_revenue"),
            q.alias("_q"),
            F.count_if(F.col("days_since_registration") <= 30).alias("new_customers_30d"),
            F.count_if(F.col("days_since_registration") <= 90).alias("new_customers_90d"),
        )
        .select(
            "customer_segment",
            "customer_count",
            "total_revenue",
            "avg_revenue_per_customer",
            "avg_orders_per_customer",
            "avg_order_value",
            "avg_estimated_clv",
            "min_revenue",
            "max_revenue",
            F.col("_q")[0].alias("revenue_25th_percentile"),
            F.col("_q")[1].alias("revenue_median"),
            F.col("_q")[2].alias("revenue_75th_percentile"),
            "new_customers_30d",
            "new_customers_90d",
            F.lit(settings.run_ts).alias("last_updated_at"),
        )
    )


def segment_revenue_quartiles_exact(dim: DataFrame) -> DataFrame:
    buyers = dim.where(F.col("customer_segment") != S.NO_ORDERS_SEGMENT)
    q = exact_quantiles(buyers, "customer_segment", "lifetime_revenue")
    return q.select(
        "customer_segment",
        F.col("0").alias("revenue_25th_percentile"),
        F.col("1").alias("revenue_median"),
        F.col("2").alias("revenue_75th_percentile"),
    )


def rfm_segment_matrix(history: DataFrame) -> DataFrame:
    """Buyers and revenue per (R, F, M) score triple with its segment."""
    return history.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.first("customer_segment").alias("customer_segment"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("days_since_last_order").alias("avg_days_since_last_order"),
    )


def segment_country_summary(dim: DataFrame) -> DataFrame:
    return dim.groupBy("customer_segment", "country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_revenue").alias("total_revenue"),
        F.sum("lifetime_orders").cast("bigint").alias("total_orders"),
        F.avg("estimated_clv").alias("avg_estimated_clv"),
    )


def missing_segments(dim: DataFrame, required=S.REQUIRED_SEGMENTS) -> DataFrame:
    """Required segments with no customers, each with a count of 0."""
    spark = dim.sparkSession
    wanted = spark.createDataFrame([(s,) for s in required], "customer_segment string")
    present = dim.select("customer_segment").where(F.col("customer_segment").isin(list(required))).distinct()
    return wanted.join(present, "customer_segment", "left_anti").select("customer_segment", F.lit(0).cast("bigint").alias("customer_count"))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """E-mails (trimmed, lower-cased) held by two or more distinct accounts."""
    from shopmarts.functions import strip_ws

    pairs = customers.select(F.lower(strip_ws("email")).alias("email"), "customer_id").where(F.col("email").isNotNull()).distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count("customer_id").alias("customer_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customer_count") >= 2)
    )


def registration_to_first_order(history: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Days from registration to first delivered order, per acquisition month."""
    regs = stg_customers.select("customer_id", "customer_created_at").where(F.col("customer_created_at").isNotNull())
    lag = history.select("customer_id", "acquisition_cohort", "first_order_date").join(regs, "customer_id").withColumn(
        "_lag", F.datediff("first_order_date", "customer_created_at")
    )
    return lag.groupBy("acquisition_cohort").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("_lag").alias("avg_lag_days"),
        F.min("_lag").cast("bigint").alias("min_lag_days"),
        F.max("_lag").cast("bigint").alias("max_lag_days"),
        F.count_if(F.col("_lag") < 0).alias("early_buyers"),
    )


def customer_value_bands(dim: DataFrame) -> DataFrame:
    """Customers and revenue per band of lifetime revenue and segment, for sizing campaigns.

    Bands begin at 100, 200, 500, 1000, 2000, 5000 and so on without end; a
    lifetime revenue below 100, after rounding to cents, has the NULL band.
    """
    whole = F.floor(round_half_away(F.col("lifetime_revenue")))
    power = F.rpad(F.lit("1"), F.length(whole.cast("string")), F.lit("0")).cast("bigint")
    start = F.when(whole >= 5 * power, 5 * power).when(whole >= 2 * power, 2 * power).otherwise(power)
    banded = dim.withColumn("band_from", F.when(whole >= S.MONETARY_REVENUE_MIN[-1], start))
    return banded.groupBy("band_from", "customer_segment").agg(F.count("*").alias("customer_count"), F.sum("lifetime_revenue").alias("total_revenue"))
