"""Reports without reference SQL, checked against their rules directly."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shopmarts.operators.quality import schema_conformance
from shopmarts.plans import jobs, runs
from shopmarts.sources.schemas import PRODUCTS
from tests import brute
from tests.conftest import data_dir


def _add_months(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.month - 1 + k, 12)
    y, m = d.year + y, m + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def _spine(start: dt.date, end: dt.date) -> set:
    def week_start(d):
        return d - dt.timedelta(days=(d.weekday() + 1) % 7)

    counts = {
        "day": (end - start).days,
        "week": (week_start(end) - week_start(start)).days // 7,
        "month": (end.year - start.year) * 12 + end.month - start.month,
        "quarter": (end.year - start.year) * 4 + (end.month - 1) // 3 - (start.month - 1) // 3,
        "year": end.year - start.year,
    }
    step = {
        "day": lambda i: start + dt.timedelta(days=i),
        "week": lambda i: start + dt.timedelta(days=7 * i),
        "month": lambda i: _add_months(start, i),
        "quarter": lambda i: _add_months(start, 3 * i),
        "year": lambda i: _add_months(start, 12 * i),
    }
    return {(p, step[p](i)) for p, n in counts.items() for i in range(n + 1)}


def test_calendar_spines(spark):
    sf = data_dir("sf0.01")
    start = brute.load(sf, "shop_orders").order_date.dropna().min()
    got = {(r.part, r.date_day) for r in jobs.calendar_spines(spark, sf).collect()}
    assert got == _spine(start, dt.date(2025, 1, 1))


def _within_rank_tolerance(values: list[float], approx: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, n / 100)
    positions = [i + 1 for i, v in enumerate(values) if v == approx]
    return any(abs(p - target) <= tol for p in positions)


def test_approximate_segment_quartiles(spark):
    sf = data_dir("sf0.01")
    dim = jobs.marts(spark, sf).dim_customers
    revenue = {}
    for r in dim.where(F.col("customer_segment") != "No Orders").select("customer_segment", "lifetime_revenue").collect():
        revenue.setdefault(r[0], []).append(r[1])
    for r in jobs.customer_segments(spark, sf).collect():
        vals = revenue[r.customer_segment]
        assert r.customer_count == len(vals)
        for q, v in ((0.25, r.revenue_25th_percentile), (0.5, r.revenue_median), (0.75, r.revenue_75th_percentile)):
            assert _within_rank_tolerance(vals, v, q)


def test_approximate_category_quartiles(spark):
    sf = data_dir("odd")
    perf = jobs.marts(spark, sf).int_product_performance.where(F.col("total_revenue").isNotNull())
    revenue = {}
    for r in perf.select("category", "total_revenue").collect():
        revenue.setdefault(r[0], []).append(r[1])
    rows = jobs.category_revenue_quartiles_approx(spark, sf).collect()
    assert len(rows) == len(revenue)
    for r in rows:
        vals = revenue[r.category]
        assert r.product_count == len(vals)
        for q, v in ((0.25, r.revenue_p25), (0.5, r.revenue_p50), (0.75, r.revenue_p75)):
            assert _within_rank_tolerance(vals, v, q)


def test_stored_copies_equal_models(spark):
    sf = data_dir("sf0.001")
    m = jobs.marts(spark, sf)
    orders = runs.write_orders_partitioned(spark, sf)
    assert orders.where(F.trunc("order_date", "month") != F.col("order_partition")).count() == 0
    assert orders.drop("order_partition").exceptAll(m.stg_orders).count() == 0
    assert m.stg_orders.exceptAll(orders.drop("order_partition")).count() == 0
    clustered = runs.write_customers_clustered(spark, sf)
    assert clustered.exceptAll(m.dim_customers).count() == 0 and m.dim_customers.exceptAll(clustered).count() == 0


def test_full_build_counts_match_models(spark):
    sf = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in runs.full_build_job(spark, sf).collect()}
    m = jobs.marts(spark, sf)
    for name in ("stg_customers", "stg_orders", "dim_customers", "dim_products", "fct_orders", "daily_sales_summary", "cohort_analysis"):
        assert counts[name] == getattr(m, name).count(), name
    assert counts["customer_segments_snapshot"] == m.dim_customers.where(F.col("customer_segment") != "No Orders").count()
    assert counts["dim_date"] == 1096 and counts["data_quality_dashboard"] == 4


def test_segment_migration_covers_every_customer(spark):
    sf = data_dir("sf0.001")
    rows = runs.segment_migration(spark, sf).collect()
    m = jobs.marts(spark, sf)
    assert sum(r.customer_count for r in rows) == m.stg_customers.count()


def test_schema_conformance_reports_mismatches(spark):
    wrong = spark.createDataFrame([(1, "x", 1)], "product_id bigint, product_name string, extra int")
    got = {tuple(r) for r in schema_conformance({"products": wrong}, {"products": PRODUCTS}).collect()}
    assert ("products", "extra", None, "int") in got
    assert ("products", "price", "double", None) in got
    assert not any(r[1] == "product_id" for r in got)
