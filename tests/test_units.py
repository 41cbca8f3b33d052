"""Unit tests on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmarts.functions import product_array, strip_ws, sunday_week_of_year
from shopmarts.operators import ranking
from shopmarts.operators.calendar import date_spine, dim_date
from shopmarts.operators.products import delivered_lines, product_sales
from shopmarts.operators.ranking import Rank, numbered, ranked
from shopmarts.operators.staging import latest_by_key, stg_products
from shopmarts.plans.marts import Marts
from shopmarts.sources.csv import load_csv, write_csv
from shopmarts.sources.landing import Landing
from shopmarts.sources.schemas import SHOP_ORDERS
from shopmarts.sources.workspace import stored
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_strip_ws_removes_tabs_and_newlines(spark):
    df = spark.createDataFrame([(" \tA b\n",), (None,), ("\r\nx\x0b",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["A b", None, "x"]


def test_price_tiers_and_margins(spark):
    rows = [(1, " a ", None, None, 50.0, 60.0), (2, "b", "c", "d", 200.0, 100.0), (3, "c", "c", "d", 500.0, None), (4, "d", "c", "d", None, 1.0), (5, "e", "c", "d", 0.0, 1.0), (6, "f", "c", "d", 49.99, 1.0)]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, category string, brand string, price double, cost double")
    out = {r.product_id: r for r in stg_products(df).collect()}
    assert [out[i].price_tier for i in range(1, 7)] == ["Medium", "Medium", "High", "Premium", "Low", "Low"]
    assert out[1].margin_percentage == -20.0 and out[1].product_name == "a"
    assert out[3].margin_percentage is None and out[4].margin_percentage == 0.0 and out[5].margin_percentage == 0.0


def test_product_array_cuts_to_shorter(spark):
    df = spark.createDataFrame([([1, 2, 3], ["a", "b"]), ([], ["a"]), ([5], [])], "ids array<bigint>, names array<string>")
    got = [[tuple(x) for x in r[0]] for r in df.select(product_array(F.col("ids"), F.col("names"))).collect()]
    assert got == [[(1, "a"), (2, "b")], [], []]


def test_sunday_week_numbers(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "d date")
    assert [r[0] for r in days.select(sunday_week_of_year(F.col("d"))).collect()] == [1, 0, 52]


def test_dim_date_covers_range(spark):
    d = dim_date(spark)
    assert d.count() == 1096
    row = d.where(F.col("date_day") == F.lit(dt.date(2023, 1, 1))).first()
    assert (row.day_name, row.week_of_year, row.is_weekday, row.fiscal_quarter, row.day_of_week) == ("Sunday", 1, False, "Q1", 1)


def test_month_spine_passes_end_and_negative_is_empty(spark):
    got = [r[0] for r in date_spine(spark, dt.date(2024, 1, 31), dt.date(2024, 4, 1), "month").collect()]
    assert got == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    assert date_spine(spark, dt.date(2024, 5, 1), dt.date(2024, 4, 1), "day").count() == 0


def test_latest_by_key_takes_newest_version(spark):
    rows = [(1, "a", 1), (1, "b", 3), (1, "c", 2), (2, "x", 5), (2, "x", 5)]
    df = spark.createDataFrame(rows, "k bigint, v string, ts bigint")
    assert sorted(tuple(r) for r in latest_by_key(df, "k", "ts").collect()) == [(1, "b", 3), (2, "x", 5)]


@pytest.fixture
def many_ranges(spark):
    """Keep small sorts in several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_equal_window_ranks(spark, many_ranges):
    # Many repeated values, zeros of both signs and NULLs, so that ranges split ties.
    data = [(i, None if i % 17 == 0 else float((i * 7919) % 50) * (-1) ** i, i % 3) for i in range(1, 400)]
    df = spark.createDataFrame(data, "id bigint, v double, w bigint")
    up, down, other = F.col("v").asc_nulls_first(), F.col("v").desc_nulls_last(), F.desc("w")
    expected = df.select(
        "*",
        F.row_number().over(Window.orderBy(down, "id")).alias("best"),
        F.row_number().over(Window.orderBy(other, "id")).alias("other"),
        F.rank().over(Window.orderBy(up)).alias("position"),
        F.lit(399).alias("n"),
    )
    got = ranked(df, "id", {"best": Rank("v"), "other": Rank("w"), "position": Rank("v", descending=False, ties=True)}, total="n")
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_numbers_equal_window_numbers(spark, many_ranges):
    # One hot customer, NULL customers and several orders on one day.
    data = [(i, None if i % 13 == 0 else (7 if i % 3 == 0 else i % 10), dt.date(2024, 1, 1 + (i * 7) % 28)) for i in range(500)]
    df = spark.createDataFrame(data, "order_id bigint, customer_id bigint, order_date date")
    w = Window.partitionBy("customer_id")
    expected = df.select("*", F.row_number().over(w.orderBy("order_date", "order_id")).alias("s"), F.count("*").over(w).alias("n"))
    got = numbered(df, "customer_id", ("order_date", "order_id"), "s", total="n")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_numbered_rows_carry_what_is_known_of_their_group(spark, many_ranges):
    df = spark.createDataFrame([(i, None if i % 13 == 0 else (7 if i % 3 == 0 else i % 10)) for i in range(500)], "order_id bigint, customer_id bigint")
    about = spark.createDataFrame([(7, "hot"), (1, "one"), (99, "absent")], "customer_id bigint, name string")
    got = numbered(df, "customer_id", ("order_id",), "s", about=about)
    expected = numbered(df, "customer_id", ("order_id",), "s").join(about, "customer_id", "left").select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert {r.name for r in got.collect()} == {"hot", "one", None}


def test_the_order_fact_reads_lines_once_and_splits_a_hot_customer(spark, many_ranges, monkeypatch):
    computed = []
    monkeypatch.setattr(ranking, "stored", lambda df, name: computed.append(df) or stored(df, name))
    fact = Marts(spark, Landing.read(spark, data_dir("sf0.01"))).fct_orders
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*computed, fact)]
    assert sum(line.count("order_lines.parquet") for plan in plans for line in plan.splitlines() if "FileScan" in line) == 1
    hot = fact.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    assert computed[0].where(F.col("customer_id") == hot).select(F.spark_partition_id()).distinct().count() > 1


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows with padding, tabs, newlines and quotes in the status text.
    rows = [
        (1, 10, dt.date(2024, 1, 2), ' de"livered\t', 10.5, None, 1.0, dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
        (2, None, None, "line\nbreak", None, 0.0, None, dt.datetime(2024, 1, 3, tzinfo=UTC)),
        (3, None, None, "", None, 0.0, None, None),
        (4, None, None, None, None, 1e-7, None, None),
    ]
    df = spark.createDataFrame(rows, SHOP_ORDERS)
    write_csv(df, str(tmp_path / "csv"))
    back = load_csv(spark, str(tmp_path / "csv"), SHOP_ORDERS)
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[0]) == sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    # Made up for the test: texts with line breaks, so that rows and lines differ.
    df = spark.range(0, 25, 1, 2).select("id", F.concat(F.lit("a\nb"), "id").alias("text"))
    write_csv(df, str(tmp_path / "csv"), file_rows=5)
    back = load_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect())) == [(i, f"a\nb{i}") for i in range(25)]
    assert max(r[0] for r in back.groupBy(F.input_file_name()).agg(F.count("*")).select("count(1)").collect()) == 5


def test_csv_rejects_malformed(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("order_id,customer_id,order_date,order_status,total_amount,shipping_cost,tax_amount,ingested_at\nx,1,2024-01-01,\"a\",1,1,1,2024-01-01 00:00:00.000000\n")
    with pytest.raises(Exception):
        load_csv(spark, str(path), SHOP_ORDERS).collect()


def test_strip_ws_removes_non_breaking_and_other_wide_spaces(spark):
    rows = spark.createDataFrame([("\u00a0Spain\u3000",), ("\u2009\x85 a\u00a0b\t\u2028",)], "t string")
    assert [r.t for r in rows.select(strip_ws("t").alias("t")).collect()] == ["Spain", "a\u00a0b"]


def test_product_totals_meet_the_catalogue_after_they_are_summed(spark):
    """One product on very many lines must not gather its lines in one task."""
    lines = spark.createDataFrame([(i % 5, i % 2, 2, 3.0, 6.0) for i in range(20)], "order_id long, product_id long, quantity long, unit_price double, total_price double")
    orders = spark.createDataFrame([(i, dt.date(2024, 1, 1 + i), i % 2, "delivered") for i in range(5)], "order_id long, order_date date, customer_id long, order_status string")
    catalogue = spark.createDataFrame([(0, 1.0), (1, None)], "product_id long, cost double")
    sales = product_sales(delivered_lines(lines, orders), catalogue)
    assert {r.product_id: (r.total_orders, r.total_quantity_sold, r.unique_customers, r.total_cost) for r in sales.collect()} == {0: (5, 20, 2, 20.0), 1: (5, 20, 2, None)}
    tree = sales._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("Join Inner, (product_id") < tree.index("Aggregate [product_id")
