"""Plan shape: no Python evaluation, no Cartesian products, pruned scans,
and results that do not depend on the shuffle partition count."""

from __future__ import annotations

import pytest

from shopmarts.operators import orders
from shopmarts.plans import jobs
from tests.conftest import data_dir

LAZY_JOBS = (
    "int_customer_order_history",
    "delivered_customer_orders",
    "monthly_sales_summary",
    "category_daily_sales",
    "price_tier_revenue",
    "cohort_retention_matrix",
    "cohort_repeat_rate",
    "rfm_segment_matrix",
    "orphan_orders",
    "late_arrival_profile",
    "quarantine_orders",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan has {node}"


def test_scans_read_only_needed_columns(spark):
    m = jobs.marts(spark, data_dir("sf0.001"))
    plans = [_plan(orders.order_line_totals(m.stg_order_items, m.stg_products)), _plan(m.int_customer_order_history)]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    line_scans = [line for line in scans if "order_lines" in line]
    assert line_scans and all("unit_price" not in line and "ingested_at" not in line for line in line_scans)
    assert all("email" not in line for line in scans)


@pytest.mark.parametrize("name", ("int_customer_order_history", "daily_sales_summary", "int_product_performance"))
def test_results_do_not_depend_on_partition_count(spark, name):
    sf = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, sf).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = getattr(jobs, name)(spark, sf).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def rounded(rows):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    assert rounded(few) == rounded(many)
