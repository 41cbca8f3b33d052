"""Stored tables: what readers see before, during and after a change, and which files a merge writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmarts.plans.builds import StopRequested, Warehouse, full_build
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing
from shopmarts.sources.tables import StoredTable
from tests.conftest import data_dir

SCHEMA = "k bigint, p string, v bigint"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_moves_rows_and_rewrites_only_touched_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "p")
    table.replace(spark.createDataFrame([(1, "a'\\", 1), (2, "a'\\", 2), (3, "b", 3), (4, "c", 4), (6, None, 6)], SCHEMA))
    kept = {f for f in table.read().inputFiles() if "p=c" in f}
    table.merge(spark.createDataFrame([(1, "b", 10), (5, "d", 5)], SCHEMA), "k")
    assert rows(table.read()) == rows(spark.createDataFrame([(1, "b", 10), (2, "a'\\", 2), (3, "b", 3), (4, "c", 4), (5, "d", 5), (6, None, 6)], SCHEMA))
    # The last row of a partition leaves it, also a null one.
    table.merge(spark.createDataFrame([(2, "b", 20), (6, "b", 60)], SCHEMA), "k")
    table.merge(spark.createDataFrame([(7, "d", 7)], SCHEMA), "k")
    assert rows(table.read()) == rows(spark.createDataFrame([(1, "b", 10), (2, "b", 20), (3, "b", 3), (4, "c", 4), (5, "d", 5), (6, "b", 60), (7, "d", 7)], SCHEMA))
    table.merge(spark.createDataFrame([(8, None, 8)], SCHEMA), "k")
    assert rows(table.read().where("p IS NULL")) == [(8, None, 8)]
    assert kept and kept == {f for f in table.read().inputFiles() if "p=c" in f}


def test_readers_see_the_old_state_until_the_switch(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "t"), "p")
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA))
    table.merge(spark.createDataFrame([(1, "a", 10)], SCHEMA), "k")
    show, before, seen = StoredTable._show, rows(table.read()), []
    monkeypatch.setattr(StoredTable, "_show", lambda *a: seen.append(rows(table.read())) or show(*a))
    reader = table.read()
    table.merge(spark.createDataFrame([(2, "a", 20)], SCHEMA), "k")
    assert seen == [before] and rows(reader) == before
    assert rows(table.read()) == [(1, "a", 10), (2, "a", 20)]


def test_a_write_that_dies_leaves_the_old_state(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "t"), "p")
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_show", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame([(1, "b", 9)], SCHEMA), "k", run_id="r")
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 2)]
    for _ in range(2):
        table.merge(spark.createDataFrame([(1, "b", 9)], SCHEMA), "k", run_id="r")
    assert rows(table.read()) == [(1, "b", 9), (2, "b", 2)]


def test_appending_again_under_one_run_adds_nothing(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    for run, row in [("r1", (1, "a", 1)), ("r2", (2, "b", 2)), ("r2", (2, "b", 2)), ("r3", (3, "c", 3))]:
        table.append(spark.createDataFrame([row], SCHEMA), run, meta={"last": run})
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 2), (3, "c", 3)] and table.meta() == {"last": "r3"}


def test_filters_reach_partitions_and_clustered_files(spark, tmp_path):
    days = spark.range(1000).select("id", F.expr("date_add(DATE'2024-01-01', cast(id % 10 as int))").alias("day"), (F.col("id") % 4).alias("segment"))
    table = StoredTable(spark, str(tmp_path / "days"), "day")
    table.replace(days)
    table.merge(days.where("id < 3"), "id")
    plan = table.read().where(F.col("day") == dt.date(2024, 1, 9))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [") == 2 and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    clustered = StoredTable(spark, str(tmp_path / "clustered"))
    # So few rows would otherwise make a single file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clustered.replace(days, ("segment", "id"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    held = clustered.read().groupBy(F.input_file_name().alias("file")).agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
    # By their least and greatest segment, most files can be left out of a read of one segment.
    assert held.where("low <= 2 AND high >= 2").count() <= held.count() / 2


def test_a_second_build_sees_changed_sources_and_a_stopped_one_resumes(spark, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landing, root = Landing.read(spark, data_dir("sf0.001")), str(tmp_path)
    with pytest.raises(StopRequested):
        full_build(spark, landing, Settings(), root, stop_after="stg_products")
    marts = Warehouse(spark, root)
    first = marts.table("stg_products").read().inputFiles()
    full_build(spark, landing, Settings(), root)
    assert marts.table("stg_products").read().inputFiles() == first
    repriced = landing.products.withColumn("price", F.lit(7.0))
    monkeypatch.setattr(Landing, "products", property(lambda self: repriced))
    full_build(spark, Landing.read(spark, data_dir("sf0.001")), Settings(), root)
    assert [r.price for r in marts.read("dim_products").select("price").distinct().collect()] == [7.0]


def test_checks_are_counted_while_rows_are_written(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "p")
    made = spark.range(0, 1000, numPartitions=4).selectExpr("id AS k", "string(id % 3) AS p", "if(id % 10 = 0, NULL, id) AS v")
    checks = {"no_value": F.col("v").isNull(), "negative": F.col("v") < 0}
    table.replace(made, ("k",), checks=checks)
    assert table.failures() == {"no_value": 100, "negative": 0}
    table.merge(spark.createDataFrame([(0, "0", 5)], SCHEMA), "k")
    assert table.failures() == {}  # the merge saw a few rows only
    table.replace(made.limit(0), ("k",), checks=checks)
    assert set(table.failures().values()) <= {0}


def test_merging_stored_updates_makes_no_second_copy(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "p")
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA))
    spark.createDataFrame([(1, "b", 10)], SCHEMA).write.parquet(str(tmp_path / "updates"))
    table.merge(spark.read.schema(SCHEMA).parquet(str(tmp_path / "updates")), "k", stored=True)
    assert rows(table.read()) == [(1, "b", 10), (2, "b", 2)]
    assert not list((tmp_path / "t").glob("updates_*"))
