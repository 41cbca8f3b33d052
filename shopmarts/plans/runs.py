"""Jobs that span several runs or exercise the store: incremental loads,
snapshots, builds and partitioned or clustered writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import first_of_month
from shopmarts.operators import history, incremental, persons, repeat_buyers, staging
from shopmarts.operators.staging import STG_ORDER_COLUMNS
from shopmarts.plans.builds import MID_YEAR, SNAPSHOT, YEAR_END, Warehouse, exact_refresh, full_build, repair_orders, two_run_refresh
from shopmarts.plans.jobs import session
from shopmarts.plans.layouts import LAYOUTS
from shopmarts.plans.marts import Marts
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing
from shopmarts.sources.tables import StoredTable
from shopmarts.sources.workspace import new_run_dir, stored


def _landing(spark: SparkSession, source_dir: str) -> Landing:
    return Landing.read(session(spark), source_dir)


# -- incremental loads --------------------------------------------------------
class IncrementalChain:
    """stg_orders, fct_orders and daily_sales_summary stored at ``root``, first
    built at ``first`` from the rows that had arrived, then refreshed at
    ``second`` from all rows."""

    def __init__(
        self, spark: SparkSession, landing: Landing, root: str, first: dt.date = MID_YEAR, second: dt.date = YEAR_END, carry_history: bool = False
    ):
        self.spark, self.landing, self.root, self.carry_history = spark, landing, root, carry_history
        self.s1, self.s2 = Settings.for_day(first), Settings.for_day(second)
        self.stg = StoredTable(spark, f"{root}/stg_orders", "order_date")
        self.fct = StoredTable(spark, f"{root}/fct_orders", "order_date")
        self.daily = StoredTable(spark, f"{root}/daily_sales_summary", "date")
        self.run1 = Marts(spark, landing.arrived_before(self.s1.run_ts), self.s1)
        self.run2 = Marts(spark, landing, self.s2)

    def stg_run1(self) -> None:
        self.stg.replace(self.run1.stg_orders, LAYOUTS["stg_orders"][1], run_id="run1")
        # The facts and the customers' segments start from the cleaned orders, not from the landing rows again.
        self.run1.use(stg_orders=self.stg.read())

    def stg_run2(self) -> None:
        stored = self.stg.read()
        self.stg.merge(incremental.stg_orders_updates(self.landing.orders, stored, self.s2), "order_id", LAYOUTS["stg_orders"][1], run_id="run2")
        self.run2.use(stg_orders=self.stg.read())

    def fct_run1(self) -> None:
        self.fct.replace(self.run1.fct_orders, LAYOUTS["fct_orders"][1], run_id="run1")

    def fct_run2(self) -> None:
        m = self.run2
        updates = incremental.fct_orders_updates(m.stg_orders, m.stg_order_items, m.stg_products, m.dim_customers, self.fct.read(), self.carry_history)
        self.fct.merge(updates, "order_id", LAYOUTS["fct_orders"][1], run_id="run2")

    def daily_run1(self) -> None:
        self.daily.replace(incremental.daily_sales_updates(self.fct.read(), None, self.s1), run_id="run1")

    def daily_run2(self) -> None:
        updates = incremental.daily_sales_updates(self.fct.read(), self.daily.read(), self.s2, self.carry_history)
        self.daily.merge(updates, "date", run_id="run2")


def stg_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    chain = IncrementalChain(spark, _landing(spark, source_dir), new_run_dir(spark, "stg_orders_incremental"))
    chain.stg_run1()
    chain.stg_run2()
    return chain.stg.read()


def fct_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    chain = IncrementalChain(spark, _landing(spark, source_dir), new_run_dir(spark, "fct_orders_incremental"))
    chain.stg_run1()
    chain.fct_run1()
    chain.stg_run2()
    chain.fct_run2()
    return chain.fct.read()


def _daily_chain(spark: SparkSession, source_dir: str, job: str, carry_history: bool) -> DataFrame:
    chain = IncrementalChain(spark, _landing(spark, source_dir), new_run_dir(spark, job), carry_history=carry_history)
    chain.stg_run1()
    chain.fct_run1()
    chain.daily_run1()
    chain.stg_run2()
    chain.fct_run2()
    chain.daily_run2()
    return chain.daily.read()


def daily_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily_chain(spark, source_dir, "daily_sales_incremental", carry_history=False)


def daily_sales_carry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-run daily summary whose refresh continues order numbers, averages and lags from the stored rows."""
    return _daily_chain(spark, source_dir, "daily_sales_carry_history", carry_history=True)


def watermark_skipped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the strict watermark of the year-end order refresh leaves out."""
    landing = _landing(spark, source_dir)
    chain = IncrementalChain(spark, landing, new_run_dir(spark, "watermark_skipped_orders"))
    chain.stg_run1()
    return incremental.skipped_by_watermark(landing.orders, chain.stg.read(), chain.s1.run_ts)


# -- snapshots ----------------------------------------------------------------
def snapshot_runs(spark: SparkSession, landing: Landing, runs: list[tuple[dt.date, bool]], root: str) -> StoredTable:
    """Apply the customer snapshot once per run day, storing history after each run.

    ``runs`` lists (day, all_rows): the run's ``as_of`` and whether it reads
    every order row or only those ingested before its midnight.  The run day
    is the commit's run id, so calling again with the same ``root`` resumes
    after the last completed run.
    """
    store = StoredTable(spark, f"{root}/{SNAPSHOT}", LAYOUTS[SNAPSHOT][0])
    done = store.last_run_id()
    left = [(Settings.for_day(day), all_rows) for day, all_rows in runs if done is None or day.isoformat() > done]
    if not left:
        return store
    # Orders are read, cleaned and their versions sorted out once for all runs.  Lying together
    # by customer, they are summed before they are passed on.
    versions = staging.order_versions(landing.orders, [None if all_rows else settings.run_ts for settings, all_rows in left])
    cleaned = staging.clean_orders(versions, kept=("_since", "_until"))
    cleaned = stored(cleaned.repartitionByRange("customer_id", "order_id"), "order_versions")
    for position, (settings, _) in enumerate(left):
        orders = staging.dated_by_run(staging.versions_at(cleaned, position), settings)
        current = history.snapshot_source(Marts(spark, landing, settings, stg_orders=orders).dim_customers)
        history.apply_snapshot(store, current, settings.as_of.isoformat())
    return store


def customer_segments_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    store = snapshot_runs(spark, _landing(spark, source_dir), [(MID_YEAR, False), (YEAR_END, True)], new_run_dir(spark, "customer_segments_snapshot"))
    return store.read().select(*history.SNAPSHOT_COLUMNS)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def segment_history_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replay the snapshot at every month end of 2022 to 2024 (36 runs).

    Called again with the same ``root``, it goes on after the last completed run.
    """
    runs = [(d, False) for d in month_starts(dt.date(2022, 2, 1), dt.date(2025, 1, 1))]
    store = snapshot_runs(spark, _landing(spark, source_dir), runs, root or new_run_dir(spark, "segment_history_monthly"))
    return store.read().select(*history.SNAPSHOT_COLUMNS)


def orders_with_segment_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its buyer's segment on the order date, from the monthly history, and today's."""
    versions = segment_history_monthly(spark, source_dir)
    return history.segment_at_order(Marts(spark, _landing(spark, source_dir), Settings()).fct_orders, versions)


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    landing = _landing(spark, source_dir)
    s1, s2 = Settings.for_day(MID_YEAR), Settings.for_day(YEAR_END)
    before = Marts(spark, landing.arrived_before(s1.run_ts), s1).dim_customers
    after = Marts(spark, landing, s2).dim_customers
    return history.segment_migration(before, after)


# -- builds -------------------------------------------------------------------
def full_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_build(spark, _landing(spark, source_dir), Settings(), new_run_dir(spark, "full_build"))


def refresh_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return two_run_refresh(spark, _landing(spark, source_dir), new_run_dir(spark, "refresh_build"))


def refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-run refresh with run 2 stopped after storing stg_orders and started again."""
    return two_run_refresh(spark, _landing(spark, source_dir), new_run_dir(spark, "refresh_restart"), stop_after="stg_orders")


def exact_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A build at mid-year, then a year-end refresh that also takes late, restated and undated orders; the daily summary."""
    landing, root = _landing(spark, source_dir), new_run_dir(spark, "exact_refresh")
    first, second = Settings.for_day(MID_YEAR), Settings.for_day(YEAR_END)
    full_build(spark, landing.arrived_before(first.run_ts), first, root)
    return exact_refresh(spark, landing, second, root, since=first.run_ts)


def full_refresh_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh incrementally, then rebuild the order tables in full and compare each day's figures."""
    landing, root = _landing(spark, source_dir), new_run_dir(spark, "full_refresh_repair")
    two_run_refresh(spark, landing, root)
    return repair_orders(spark, landing, Settings(), root)


# -- customers ----------------------------------------------------------------
def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime figures per person, with the stored table that maps each account to its person."""
    m = Marts(spark, _landing(spark, source_dir), Settings())
    store = StoredTable(spark, f"{new_run_dir(spark, 'merge_duplicate_customers')}/account_persons")
    store.replace(persons.account_persons(m.stg_customers), ("customer_id",))
    return persons.merged_customers(store.read(), m.stg_orders)


def predict_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the buyers of mid-2024 on buying again by year end, beside what they did.

    The model learns from the two half-years before, as known on the scoring day.
    """
    landing, then = _landing(spark, source_dir), Settings.for_day(MID_YEAR)
    known = Marts(spark, landing.arrived_before(then.run_ts), then)
    periods = [(dt.date(2023, 7, 1), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), MID_YEAR)]
    model = repeat_buyers.learn(known.stg_orders, periods)
    buyers = known.int_customer_order_history.select("customer_id")
    scores = repeat_buyers.scored(buyers, repeat_buyers.buyer_features(known.stg_orders, MID_YEAR), model)
    return repeat_buyers.bought_between(scores, Marts(spark, landing, Settings()).stg_orders, MID_YEAR, YEAR_END)


# -- partitioned and clustered stores -----------------------------------------
def with_order_partition(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.withColumn("order_partition", first_of_month(F.col("order_date")))


def read_orders_between(store: StoredTable, start: dt.date, end: dt.date) -> DataFrame:
    """Orders dated ``start``..``end`` read from a month-partitioned store,
    opening only the folders of the months in range."""
    months = F.col("order_partition").between(F.lit(start.replace(day=1)), F.lit(end))
    return store.read().where(months & F.col("order_date").between(F.lit(start), F.lit(end)))


def write_orders_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marts(session(spark), Landing.read(spark, source_dir), Settings())
    store = StoredTable(spark, f"{new_run_dir(spark, 'write_orders_partitioned')}/orders", "order_partition")
    store.replace(with_order_partition(m.stg_orders), ("order_date", "order_id"))
    return store.read()


def upsert_orders_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    landing = _landing(spark, source_dir)
    s1, s2 = Settings.for_day(MID_YEAR), Settings.for_day(YEAR_END)
    store = StoredTable(spark, f"{new_run_dir(spark, 'upsert_orders_partitioned')}/orders", "order_partition")
    store.replace(with_order_partition(staging.stg_orders(landing.arrived_before(s1.run_ts).orders, s1)), ("order_date", "order_id"), run_id="run1")
    stored = store.read().select(*STG_ORDER_COLUMNS)
    updates = with_order_partition(incremental.stg_orders_updates(landing.orders, stored, s2))
    store.merge(updates, "order_id", ("order_date", "order_id"), run_id="run2")
    return store.read()


def write_customers_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marts(session(spark), Landing.read(spark, source_dir), Settings())
    store = StoredTable(spark, f"{new_run_dir(spark, 'write_customers_clustered')}/dim_customers")
    store.replace(m.dim_customers, ("customer_segment", "country", "customer_id"))
    return store.read()


def mart_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts in full and return the results of the tests stored with them."""
    root = new_run_dir(spark, "mart_tests")
    full_build(spark, _landing(spark, source_dir), Settings(), root)
    return Warehouse(spark, root).test_results("mart_tests").read()
