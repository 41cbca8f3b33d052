"""Jobs: each takes a Spark session and the folder of landing tables and
returns its result as a DataFrame.

Jobs whose output is a stored model write it with the model's layout into
a fresh run folder under the cluster's checkpoint folder and return the
stored table read back, so the result is what readers of the store see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import cohorts, customers, landing_profile, monitoring, orders, products, quality, sketches, validation
from shopmarts.operators.calendar import date_spines
from shopmarts.operators.calendar import dim_date_for_orders as order_calendar
from shopmarts.plans.layouts import LAYOUTS
from shopmarts.plans.marts import Marts
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing, read_landing, table_path
from shopmarts.sources.schemas import LANDING_SCHEMAS
from shopmarts.sources.tables import StoredTable
from shopmarts.sources.workspace import new_run_dir, stored


def session(spark: SparkSession) -> SparkSession:
    """Prepare a session for the jobs.

    Dates are UTC calendar dates, so the session time zone is pinned.  A
    date-partitioned table has one folder per day; listing them is spread
    over at most one task per core instead of one task per folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return spark


def marts(spark: SparkSession, source_dir: str, settings: Settings = Settings()) -> Marts:
    return Marts(session(spark), Landing.read(spark, source_dir), settings)


def store_model(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Store ``df`` with the layout of model ``name`` and return the stored table."""
    partition_by, sort_cols = LAYOUTS[name]
    store = StoredTable(spark, root or f"{new_run_dir(spark, name)}/{name}", partition_by)
    store.replace(df, sort_cols)
    return store.read()


def _stored(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        m = marts(spark, source_dir)
        return store_model(spark, name, getattr(m, name))

    job.__name__ = name
    job.__doc__ = f"Build and store {name}; return the stored table."
    return job


# Stored models.
stg_customers = _stored("stg_customers")
stg_orders = _stored("stg_orders")
stg_order_items = _stored("stg_order_items")
stg_products = _stored("stg_products")
dim_customers = _stored("dim_customers")
dim_products = _stored("dim_products")
fct_orders = _stored("fct_orders")
customer_segments = _stored("customer_segments")
product_performance = _stored("product_performance")
cohort_analysis = _stored("cohort_analysis")
daily_sales_summary = _stored("daily_sales_summary")
data_quality_dashboard = _stored("data_quality_dashboard")


# Views computed on demand.
def int_customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts(spark, source_dir).int_customer_order_history


def int_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts(spark, source_dir).int_product_performance


def delivered_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return customers.delivered_customer_orders(m.stg_orders, m.stg_customers)


def segment_revenue_quartiles_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_revenue_quartiles_exact(marts(spark, source_dir).dim_customers)


def rfm_segment_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_segment_matrix(marts(spark, source_dir).int_customer_order_history)


def segment_country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_country_summary(marts(spark, source_dir).dim_customers)


def customer_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_value_bands(marts(spark, source_dir).dim_customers)


def missing_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.missing_segments(marts(spark, source_dir).dim_customers)


def registration_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return customers.registration_to_first_order(m.int_customer_order_history, m.stg_customers)


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    session(spark)
    return customers.duplicate_customer_emails(read_landing(spark, source_dir, "customer_accounts"))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.monthly_sales_summary(marts(spark, source_dir).fct_orders)


def buyers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, approximate distinct buyers and quartiles of order values per month, quarter and year.

    Orders are read once, into a stored row per day that can be merged for any period.
    """
    return sketches.figures_by_period(stored(sketches.daily_sketches(marts(spark, source_dir).fct_orders), "daily_sketches"))


def nonpositive_order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_revenue_positive(marts(spark, source_dir).fct_orders)


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.category_daily_sales(marts(spark, source_dir).sold_lines)


def product_affinity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_affinity_by_category(marts(spark, source_dir).sold_lines)


def segment_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return products.segment_product_mix(m.delivered_lines, m.int_customer_order_history, m.int_product_performance)


def price_tier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.price_tier_revenue(marts(spark, source_dir).sold_lines)


def negative_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return products.negative_margin_products(m.stg_products, m.delivered_lines)


def top_products_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_products_by_brand(marts(spark, source_dir).dim_products)


def line_discrepancy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.line_discrepancy_summary(marts(spark, source_dir).stg_order_items)


def category_revenue_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.category_revenue_quartiles_approx(marts(spark, source_dir).int_product_performance)


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention_matrix(marts(spark, source_dir).cohort_analysis)


def cohort_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return cohorts.cohort_repeat_rate(m.stg_orders, m.stg_customers)


def calendar_spines(spark: SparkSession, source_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Date spines by day, week, month, quarter and year from the first order date to ``as_of``."""
    session(spark)
    orders_df = read_landing(spark, source_dir, "shop_orders")
    bounds = orders_df.agg(F.min("order_date").alias("start")).select("start", F.lit(settings.as_of).alias("end")).where(F.col("start").isNotNull())
    return date_spines(bounds)


def dim_date_for_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_calendar(read_landing(session(spark), source_dir, "shop_orders"))


def unknown_order_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    from shopmarts.settings import ORDER_STATUSES

    stg = marts(spark, source_dir).stg_orders
    return quality.check_accepted_values(stg, "order_status", ORDER_STATUSES).withColumnRenamed("n_records", "order_count")


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing.read(session(spark), source_dir)
    return landing_profile.orphan_orders(land.orders, land.customers)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing.read(session(spark), source_dir)
    return landing_profile.orphan_order_lines(land.lines, land.orders)


def order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_profile.order_status_changes(read_landing(session(spark), source_dir, "shop_orders"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_profile.late_arrival_profile(read_landing(session(spark), source_dir, "shop_orders"))


def source_freshness(spark: SparkSession, source_dir: str, settings: Settings = Settings()) -> DataFrame:
    session(spark)
    tables = {
        "customer_accounts": (read_landing(spark, source_dir, "customer_accounts"), "created_at"),
        "shop_orders": (read_landing(spark, source_dir, "shop_orders"), "ingested_at"),
        "order_lines": (read_landing(spark, source_dir, "order_lines"), "ingested_at"),
        "job_runs": (read_landing(spark, source_dir, "job_runs"), "creation_time"),
    }
    return landing_profile.source_freshness(tables, settings)


def source_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing.read(session(spark), source_dir)
    return quality.source_tests(land.customers, land.orders, land.lines, land.products)


def schema_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    session(spark)
    raw = {name: spark.read.parquet(table_path(source_dir, name)) for name in LANDING_SCHEMAS}
    return quality.schema_conformance(raw, LANDING_SCHEMAS)


def _quarantine(spark: SparkSession, name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Write accepted rows to a clean table and failing rows to a quarantine table; return the quarantine."""
    root = new_run_dir(spark, name)
    checked = checked.select(*columns, "reason")
    # One pass computes the rule outcome; both outputs read the stored result.
    staged = StoredTable(spark, f"{root}/checked")
    staged.replace(checked)
    all_rows = staged.read()
    StoredTable(spark, f"{root}/accepted").replace(all_rows.where(F.col("reason").isNull()).drop("reason"))
    quarantine = StoredTable(spark, f"{root}/quarantine")
    quarantine.replace(all_rows.where(F.col("reason").isNotNull()))
    return quarantine.read()


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing.read(session(spark), source_dir)
    checked = validation.validate_orders(land.orders, land.customers)
    return _quarantine(spark, "quarantine_orders", checked, list(land.orders.columns))


def quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing.read(session(spark), source_dir)
    checked = validation.validate_lines(land.lines, land.orders, land.products)
    return _quarantine(spark, "quarantine_order_lines", checked, list(land.lines.columns))


# Job log.
def _jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(session(spark), source_dir, "job_runs")


def model_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.model_performance(_jobs(spark, source_dir))


def job_cost_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.job_cost_by_model(_jobs(spark, source_dir))


def failed_jobs_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.failed_jobs_daily(_jobs(spark, source_dir))


def latest_model_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.latest_model_runs(_jobs(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    from shopmarts.operators.calendar import dim_date as build

    return build(session(spark), start, end)
