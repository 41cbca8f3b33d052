"""Writers and data-quality check functions on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmarts.operators.quality import dq_completeness, dq_consistency, dq_freshness, dq_uniqueness
from shopmarts.sources.writers import materialize_table, materialize_view, write_clustered, write_partitioned

ROWS = [
    (1, dt.date(2024, 1, 5), "a@x", 10.0),
    (2, dt.date(2024, 1, 31), None, None),
    (3, dt.date(2024, 2, 1), "a@x", -5.0),
    (4, None, None, 7.0),
]
SCHEMA = "order_id bigint, order_date date, email string, total double"


def test_month_partitions_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store = write_partitioned(df, str(tmp_path / "orders"), "order_date", "month")
    back = store.read()
    assert sorted(r.order_id for r in back.collect()) == [1, 2, 3, 4]
    jan = store.read().where("order_date_month = DATE'2024-01-01'").collect()
    assert sorted(r.order_id for r in jan) == [1, 2]
    assert back.where(F.col("order_date").isNull()).first().order_date_month is None


def test_day_partitions_and_clustered_and_whole_table(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert write_partitioned(df, str(tmp_path / "daily"), "order_date").read().count() == 4
    assert write_clustered(df, str(tmp_path / "clustered"), ["email", "order_id"]).read().count() == 4
    table = materialize_table(df, str(tmp_path / "table"))
    assert table.read().exceptAll(df).count() == 0
    materialize_view(df, "orders_view")
    assert spark.sql("SELECT count(*) FROM orders_view").first()[0] == 4


def test_quality_checks(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert dq_completeness(df, "total").first().failing_records == 1
    assert dq_uniqueness(df, "email").first().failing_records == 3
    assert dq_consistency(df, F.col("total") < 0).first().failing_records == 1
    assert dq_freshness(df, "order_date", dt.date(2024, 2, 3)).first().failing_records == 2
    empty = df.where(F.lit(False))
    assert dq_freshness(empty, "order_date", dt.date(2024, 2, 3)).first().failing_records is None
