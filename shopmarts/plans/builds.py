"""Full builds, incremental refreshes and their recovery.

A ``Warehouse`` is a folder of stored tables, one per model.  A build
stores each model and later models read the stored copy, so every table
is computed once and lineage stays short.  Every commit carries the run's
id: rerunning an interrupted run skips the tables that run already
committed, so no row is applied twice and no watermark moves under a
rerun, and readers never see a half-written table.  A run that has ended is
not continued: the next one on the same day builds everything again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import history, incremental, orders, quality
from shopmarts.plans.layouts import BUILD_TABLES, LAYOUTS
from shopmarts.plans.marts import Marts
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing
from shopmarts.sources.tables import StoredTable
from shopmarts.sources.workspace import stored

SNAPSHOT = "customer_segments_snapshot"
RUNS = "started string, run_id string, ended boolean"


class StopRequested(RuntimeError):
    """Raised by a build asked to stop after a given table (to rehearse recovery)."""


class Warehouse:
    """The stored marts under ``root``, one stored table per model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> StoredTable:
        partition_by = LAYOUTS[name][0] if name in LAYOUTS else None
        return StoredTable(self.spark, f"{self.root}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return df.drop("closed_at") if name == SNAPSHOT else df

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def test_results(self, name: str) -> StoredTable:
        """Results of ``source_tests`` or ``mart_tests`` of the last run."""
        return StoredTable(self.spark, f"{self.root}/_tests/{name}")

    def run_id(self, kind: str, settings: Settings) -> str:
        """Id of the run of this kind and day that was interrupted, or of a new one."""
        runs = StoredTable(self.spark, f"{self.root}/_runs/{kind}")
        started = f"{kind}@{settings.run_ts.isoformat()}"
        last = runs.read().first() if runs.exists() else None
        if last and last.started == started and not last.ended:
            return last.run_id
        run_id = f"{started}/{uuid.uuid4().hex}"
        runs.replace(self.spark.createDataFrame([(started, run_id, False)], RUNS))
        return run_id

    def end_run(self, kind: str) -> None:
        runs = StoredTable(self.spark, f"{self.root}/_runs/{kind}")
        if runs.exists():
            runs.replace(runs.read().withColumn("ended", F.lit(True)))

    def row_counts(self, names=BUILD_TABLES) -> DataFrame:
        """One row per stored table with its row count, computed in one Spark job."""
        frames = [self.table(n).read().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class _Run:
    """One run writing into a warehouse, with an optional stop point."""

    def __init__(self, wh: Warehouse, run_id: str, stop_after: str | None):
        self.wh = wh
        self.run_id = run_id
        self.stop_after = stop_after

    def _after(self, name: str) -> DataFrame:
        if self.stop_after == name:
            raise StopRequested(f"stopped after storing {name}")
        return self.wh.read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.wh.table(name).replace(df, LAYOUTS[name][1], run_id=self.run_id, checks=quality.row_checks().get(name))
        return self._after(name)

    def merge(self, name: str, build_updates, key: str) -> DataFrame:
        """Merge the rows ``build_updates(stored)`` returns; skipped when this run already did."""
        store = self.wh.table(name)
        if not store.committed_by(self.run_id):
            stored = store.read() if store.exists() else None
            store.merge(build_updates(stored), key, LAYOUTS[name][1], run_id=self.run_id)
        return self._after(name)

    def snapshot(self, dim_customers: DataFrame) -> DataFrame:
        """Apply the type-2 snapshot of the customer dimension."""
        history.apply_snapshot(self.wh.table(SNAPSHOT), history.snapshot_source(dim_customers), self.run_id)
        return self._after(SNAPSHOT)


def _build_marts(run: _Run, m: Marts, stg_orders_step, fct_step, daily_step) -> None:
    """Store the models in dependency order; each reads the stored models before it."""
    m.use(
        stg_customers=run.replace("stg_customers", m.stg_customers),
        stg_orders=stg_orders_step(),
        stg_order_items=run.replace("stg_order_items", m.stg_order_items),
        stg_products=run.replace("stg_products", m.stg_products),
    )
    m.use(dim_customers=run.replace("dim_customers", m.dim_customers))
    m.use(dim_products=run.replace("dim_products", m.dim_products))
    run.replace("dim_date", m.dim_date)
    m.use(fct_orders=fct_step(m))
    run.replace("customer_segments", m.customer_segments)
    run.replace("product_performance", m.product_performance)
    run.replace("cohort_analysis", m.cohort_analysis)
    m.use(daily_sales_summary=daily_step(m))
    run.replace("data_quality_dashboard", m.data_quality_dashboard)
    run.snapshot(m.dim_customers)


def full_build(spark: SparkSession, landing: Landing, settings: Settings, root: str, run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Build and store every model from the landing tables; returns row counts.

    Source tests run before and mart tests after the build; their results are
    stored next to the tables under ``_tests``.
    """
    wh = Warehouse(spark, root)
    run = _Run(wh, run_id or wh.run_id("full", settings), stop_after)
    wh.test_results("source_tests").replace(
        quality.source_tests(landing.customers, landing.orders, landing.lines, landing.products), run_id=run.run_id
    )
    m = Marts(spark, landing, settings)
    _build_marts(
        run,
        m,
        lambda: run.replace("stg_orders", m.stg_orders),
        lambda mm: run.replace("fct_orders", mm.fct_orders),
        lambda mm: run.replace("daily_sales_summary", mm.daily_sales_summary),
    )
    _store_mart_tests(wh, run.run_id)
    wh.end_run("full")
    return wh.row_counts()


def refresh(spark: SparkSession, landing: Landing, settings: Settings, root: str, run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Incremental refresh of a stored warehouse; returns row counts.

    stg_orders, fct_orders and daily_sales_summary take only rows dated
    after their own stored maximum and merge them on their keys; the other
    tables are rebuilt in full from the extended tables, and the snapshot
    records a new version for every tracked customer whose stamp moved.
    """
    wh = Warehouse(spark, root)
    run = _Run(wh, run_id or wh.run_id("refresh", settings), stop_after)
    m = Marts(spark, landing, settings)

    def stg_step():
        return run.merge("stg_orders", lambda stored: incremental.stg_orders_updates(landing.orders, stored, settings), "order_id")

    def fct_step(mm: Marts):
        return run.merge(
            "fct_orders",
            lambda stored: incremental.fct_orders_updates(mm.stg_orders, mm.stg_order_items, mm.stg_products, mm.dim_customers, stored),
            "order_id",
        )

    def daily_step(mm: Marts):
        return run.merge("daily_sales_summary", lambda stored: incremental.daily_sales_updates(mm.fct_orders, stored, settings), "date")

    _build_marts(run, m, stg_step, fct_step, daily_step)
    _store_mart_tests(wh, run.run_id)
    wh.end_run("refresh")
    return wh.row_counts()


def exact_refresh(spark: SparkSession, landing: Landing, settings: Settings, root: str, since: dt.datetime) -> DataFrame:
    """Bring all rows that arrived at ``since`` or later into the stored orders, facts and daily summary.

    The three tables end equal to those of a full build, late, restated and
    undated orders included.  Only orders, buyers and days that the new rows or
    the new run date can change are recomputed, and a day whose figures stay
    the same keeps its row and stamp.  Running it again changes nothing.
    Returns the daily summary.
    """
    wh, m = Warehouse(spark, root), Marts(spark, landing, settings)
    orders_table, facts, daily = (wh.table(name) for name in ("stg_orders", "fct_orders", "daily_sales_summary"))
    updates = stored(incremental.arrived_orders(landing.orders, orders_table.read(), since, settings), "arrived_orders")
    orders_table.merge(updates, "order_id", LAYOUTS["stg_orders"][1], stored=True)
    m.use(stg_orders=orders_table.read())
    wh.table("dim_customers").replace(m.dim_customers, LAYOUTS["dim_customers"][1])
    m.use(dim_customers=wh.read("dim_customers"))

    held = facts.read()
    touched = updates.select("order_id").union(landing.lines.where(F.col("ingested_at") >= F.lit(since)).select("order_id"))
    renewed = stored(incremental.orders_to_renew(m.stg_orders, touched, held, m.dim_customers), "orders_to_renew")
    changed = stored(incremental.changed_facts(renewed, m.stg_order_items, m.stg_products, held, m.dim_customers), "changed_facts")
    facts.merge(changed, "order_id", LAYOUTS["fct_orders"][1], stored=True)
    days = stored(incremental.changed_days(changed, held), "changed_days")
    figures = stored(incremental.renewed_days(facts.read(), days, daily.read(), settings), "renewed_days")
    rows = incremental.differing(figures, daily.read(), "date", aside=("last_updated_at", "profit_margin_percentage"))
    gone = daily.read().join(figures.select("date"), "date", "left_anti")
    dates = [r[0] for r in rows.select("date").union(gone.select("date")).select(F.col("date").cast("string")).collect()]
    if dates:
        daily.overwrite(rows, dates, LAYOUTS["daily_sales_summary"][1])
    return daily.read()


def repair_orders(spark: SparkSession, landing: Landing, settings: Settings, root: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the order, fact and daily tables in full, bringing in the rows that refreshes skipped.

    Each table is replaced in one commit.  Returns every day's figures before
    and after; the old summary is still read from its own files.
    """
    wh = Warehouse(spark, root)
    daily = wh.table("daily_sales_summary")
    before = daily.read()
    run = _Run(wh, run_id or wh.run_id("repair", settings), None)
    m = Marts(spark, landing, settings)
    for name in ("stg_orders", "fct_orders", "daily_sales_summary"):
        m.use(**{name: run.replace(name, getattr(m, name))})
    wh.end_run("repair")
    return orders.compare_days(before, m.daily_sales_summary)


def _store_mart_tests(wh: Warehouse, run_id: str) -> None:
    """Store the marts' test results; what was counted while whole tables were written isn't counted again."""
    counted = {name: n for table in quality.row_checks() for name, n in wh.table(table).failures().items()}
    results = quality.mart_tests(
        wh.read("customer_segments"),
        wh.read("product_performance"),
        wh.read("cohort_analysis"),
        wh.read("daily_sales_summary"),
        wh.read("fct_orders"),
        wh.read("dim_customers"),
        counted,
    )
    wh.test_results("mart_tests").replace(results, run_id=run_id)


MID_YEAR = dt.date(2024, 7, 1)
YEAR_END = dt.date(2025, 1, 1)


def two_run_refresh(spark: SparkSession, landing: Landing, root: str, first: dt.date = MID_YEAR, second: dt.date = YEAR_END, stop_after: str | None = None) -> DataFrame:
    """A full build at ``first`` over the rows that had arrived by then, then a
    refresh at ``second`` over all rows.  With ``stop_after``, the refresh
    stops after committing that table and is started again from the top."""
    s1, s2 = Settings.for_day(first), Settings.for_day(second)
    full_build(spark, landing.arrived_before(s1.run_ts), s1, root)
    try:
        return refresh(spark, landing, s2, root, stop_after=stop_after)
    except StopRequested:
        return refresh(spark, landing, s2, root)
