"""Storage layout of each stored model: partition column and clustering columns.

Partitioning by date lets readers of a date range open only those folders;
clustering sorts rows so each file covers a narrow range of the columns
that reports filter on, which Parquet min/max statistics turn into skipped
files and row groups.
"""

from __future__ import annotations

LAYOUTS: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "stg_customers": (None, ("customer_id",)),
    "stg_orders": ("order_date", ("customer_id", "order_status")),
    "stg_order_items": (None, ("order_id",)),
    "stg_products": (None, ("product_id",)),
    "dim_customers": (None, ("customer_segment", "country", "customer_id")),
    "dim_products": (None, ("category", "abc_class", "product_id")),
    "dim_date": (None, ("date_day",)),
    "fct_orders": ("order_date", ("customer_id", "order_status")),
    "customer_segments": (None, ("customer_segment",)),
    "product_performance": (None, ("category", "abc_class")),
    "cohort_analysis": ("acquisition_cohort", ("period_number",)),
    "daily_sales_summary": ("date", ()),
    "data_quality_dashboard": (None, ("check_type", "status")),
    "customer_segments_snapshot": ("closed_at", ("customer_id", "valid_from")),
}

# Tables written by a full build, in build order.
BUILD_TABLES = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "dim_customers",
    "dim_products",
    "dim_date",
    "fct_orders",
    "customer_segments",
    "product_performance",
    "cohort_analysis",
    "daily_sales_summary",
    "data_quality_dashboard",
    "customer_segments_snapshot",
)
