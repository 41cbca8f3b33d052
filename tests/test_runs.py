"""Multi-run jobs against row-by-row versions of their rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shopmarts.plans import jobs, runs
from shopmarts.plans.builds import Warehouse, exact_refresh, full_build
from shopmarts.plans.marts import Marts
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing
from shopmarts.sources.tables import StoredTable
from tests import brute
from tests.conftest import data_dir

T1 = dt.datetime(2024, 7, 1)


def test_stg_orders_incremental_matches_two_runs(spark):
    sf = data_dir("sf0.01")
    got = {r.order_id: (r.customer_id, r.order_date, r.order_status) for r in runs.stg_orders_incremental(spark, sf).collect()}
    expected = brute.stg_orders_two_runs(brute.load(sf, "shop_orders"), T1, dt.date(2024, 7, 1), dt.date(2025, 1, 1))
    assert got == expected


def test_incremental_facts_start_from_the_stored_orders(spark, tmp_path):
    columns = "order_id long, customer_id long, order_date date, order_status string, total_amount double, shipping_cost double, tax_amount double, ingested_at timestamp"
    day = dt.date(2024, 1, 2)
    rows = [(i, 7, day, "delivered", 10.0, 1.0, 1.0, dt.datetime(2024, 1, 3)) for i in (1, 2)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/shop_orders.parquet")
    chain = runs.IncrementalChain(spark, Landing.read(jobs.session(spark), str(tmp_path)), f"{tmp_path}/stored")
    chain.stg_run1()
    assert {r.order_id for r in chain.run1.stg_orders.collect()} == {1, 2}
    assert all("/stored/" in file for file in chain.run1.stg_orders.inputFiles())


def test_upsert_partitioned_store_equals_incremental(spark):
    sf = data_dir("odd")
    stored = runs.upsert_orders_partitioned(spark, sf)
    assert stored.where(F.trunc("order_date", "month") != F.col("order_partition")).count() == 0
    got = {r.order_id: (r.customer_id, r.order_date, r.order_status) for r in stored.collect()}
    expected = brute.stg_orders_two_runs(brute.load(sf, "shop_orders"), T1, dt.date(2024, 7, 1), dt.date(2025, 1, 1))
    assert got == expected


def test_refresh_restart_equals_refresh(spark):
    sf = data_dir("sf0.001")
    plain = {tuple(r) for r in runs.refresh_build(spark, sf).collect()}
    restarted = {tuple(r) for r in runs.refresh_restart(spark, sf).collect()}
    assert plain == restarted
    assert len(plain) == 14


def test_exact_refresh_equals_a_full_build(spark, tmp_path):
    landing, later = Landing.read(jobs.session(spark), data_dir("sf0.001")), Settings.for_day(dt.date(2025, 1, 1))
    first = Settings.for_day(dt.date(2024, 7, 1))
    full_build(spark, landing.arrived_before(first.run_ts), first, f"{tmp_path}/refreshed")
    refreshed, old = Warehouse(spark, f"{tmp_path}/refreshed"), Warehouse(spark, f"{tmp_path}/refreshed").read("daily_sales_summary").collect()
    exact_refresh(spark, landing, later, f"{tmp_path}/refreshed", first.run_ts)
    expected = Marts(spark, landing, later)

    def rounded(df):
        return sorted((tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.drop("last_updated_at").collect()), key=str)

    for name in ("stg_orders", "fct_orders", "daily_sales_summary"):
        assert rounded(refreshed.read(name)) == rounded(getattr(expected, name)), name
    # Days without a change keep their row.
    days, stamps = {r.date: r for r in old}, Counter()
    for r in refreshed.read("daily_sales_summary").collect():
        before = days.get(r.date)
        same = before is not None and all(a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-4 for a, b in zip(r[:13] + r[14:18], before[:13] + before[14:18]))
        assert r.last_updated_at == (first if same else later).run_ts.replace(tzinfo=None), r
        stamps[same] += 1
    assert stamps[True] > 10 and stamps[False] > 10
    files = refreshed.read("daily_sales_summary").inputFiles()
    exact_refresh(spark, landing, later, f"{tmp_path}/refreshed", first.run_ts)
    assert refreshed.read("daily_sales_summary").inputFiles() == files


def test_snapshot_has_one_open_version_per_customer(spark):
    sf = data_dir("sf0.001")
    hist = runs.customer_segments_snapshot(spark, sf)
    per_key = hist.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
    assert per_key.where("open != 1").count() == 0
    closed = hist.where(F.col("valid_to").isNotNull())
    assert closed.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_month_store_opens_only_the_months_asked_for(spark, tmp_path):
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    orders = spark.createDataFrame(list(enumerate(dates)), "order_id long, order_date date")
    store = StoredTable(spark, str(tmp_path), "order_partition")
    store.replace(runs.with_order_partition(orders), ("order_date",))
    found = runs.read_orders_between(store, dt.date(2024, 2, 1), dt.date(2024, 2, 10))
    assert [r.order_id for r in found.collect()] == [1]
    assert found.inputFiles() and all("order_partition=2024-02-01" in f for f in found.inputFiles())


def test_mart_tests_come_from_a_stored_build(spark):
    results = runs.mart_tests(spark, data_dir("sf0.001"))
    assert results.count() == 14
    assert all("_tests/mart_tests" in f for f in results.inputFiles())
