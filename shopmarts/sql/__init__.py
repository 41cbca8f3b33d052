"""Reference SQL (DuckDB dialect) stating what the main models return.

Tests run each statement over the landing tables registered as views
under their own names and compare the rows with the Spark result.  Each
file holds the final SELECT of one model; ``base.sql`` holds the shared
cleaning and model CTEs it builds on.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "delivered_customer_orders",
    "int_customer_order_history",
    "dim_customers",
    "customer_segments_counts",
    "segment_revenue_quartiles_exact",
    "rfm_segment_matrix",
    "segment_country_summary",
    "fct_orders",
    "daily_sales_summary",
    "monthly_sales_summary",
    "int_product_performance",
    "dim_products",
    "product_performance",
    "top_products_by_brand",
    "price_tier_revenue",
    "category_daily_sales",
    "negative_margin_products",
    "line_discrepancy_summary",
    "cohort_analysis",
    "cohort_repeat_rate",
    "registration_to_first_order",
    "data_quality_dashboard",
    "orphan_orders",
    "orphan_order_lines",
    "duplicate_customer_emails",
    "unknown_order_statuses",
    "nonpositive_order_amounts",
    "order_status_changes",
    "late_arrival_profile",
    "model_performance",
    "job_cost_by_model",
    "failed_jobs_daily",
    "latest_model_runs",
    "quarantine_orders",
    "quarantine_order_lines",
    "source_tests",
    "source_freshness",
    "missing_segments",
    "cohort_retention_matrix",
    "customer_value_bands",
    "dim_date_for_orders",
    "product_affinity_by_category",
    "segment_product_mix",
)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for model ``name``."""
    body = _read(name).strip().rstrip(";")
    return f"WITH {_read('base').strip().rstrip(',')}\n{body}"
