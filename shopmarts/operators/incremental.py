"""Incremental loads: take rows dated after the stored maximum and merge them on a key.

The watermark is the largest date already stored, read as a scalar
subquery so the filter stays part of the plan (and prunes date
partitions when the source is partitioned).  It is strict: same-day,
late and undated rows are left out, as are restatements of stored orders.
An empty store counts as a first load and takes every row.

An exact refresh takes late, restated and undated rows too.  It finds the
orders, buyers and days that they can change, recomputes those alone, and ends
with the tables that a full build would make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopmarts.operators import orders as order_ops
from shopmarts.operators import staging
from shopmarts.settings import Settings


def watermark(target: DataFrame, col: str) -> Column:
    """Largest stored value of ``col`` as a scalar subquery (NULL when empty)."""
    return target.select(F.max(col)).scalar()


def rows_after_watermark(source: DataFrame, source_col: str, mark: Column) -> DataFrame:
    """Rows strictly after the watermark; every row when there is none."""
    return source.where(mark.isNull() | (F.col(source_col) > mark))


def stg_orders_updates(raw_orders: DataFrame, stored: DataFrame | None, settings: Settings = Settings()) -> DataFrame:
    """Cleaned orders of a refresh: raw rows dated after the stored maximum,
    latest version per order among them.  NULL dates never pass once a
    watermark exists."""
    if stored is None:
        return staging.stg_orders(raw_orders, settings)
    fresh = rows_after_watermark(raw_orders, "order_date", watermark(stored, "order_date"))
    return staging.stg_orders(fresh, settings)


def fct_orders_updates(
    stg_orders: DataFrame,
    stg_items: DataFrame,
    stg_products: DataFrame,
    dim_customers: DataFrame,
    stored: DataFrame | None,
    carry_history: bool = False,
) -> DataFrame:
    """Fact rows for orders dated after the stored fact's maximum.

    Sequences are numbered within the new rows only, so they restart at 1
    for each customer in every refresh; stored rows keep their numbers.
    With ``carry_history`` they go on after the customer's largest number
    among the stored rows that this refresh doesn't replace.
    """
    if stored is None:
        return order_ops.fct_orders(stg_orders, stg_items, stg_products, dim_customers)
    orders = rows_after_watermark(stg_orders, "order_date", watermark(stored, "order_date"))
    lines = stg_items.join(orders.select("order_id"), "order_id", "left_semi")
    updates = order_ops.fct_orders(orders, lines, stg_products, dim_customers)
    return continue_sequences(updates, stored) if carry_history else updates


def continue_sequences(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Raise each customer's new order numbers by the largest one that stays stored."""
    staying = stored.join(updates.select("order_id"), "order_id", "left_anti")
    last = staying.groupBy(F.col("customer_id").alias("_customer")).agg(F.max("customer_order_sequence").alias("_last"))
    number = F.col("customer_order_sequence") + F.coalesce("_last", F.lit(0))
    numbered = updates.join(last, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
    return numbered.withColumn("customer_order_sequence", number).select(*updates.columns)


def daily_sales_updates(fct: DataFrame, stored: DataFrame | None, settings: Settings = Settings(), carry_history: bool = False) -> DataFrame:
    """Daily rows for days after the stored maximum.

    Trends look only at the new days, or with ``carry_history`` also back
    into the stored ones.
    """
    if stored is None:
        return order_ops.daily_sales_summary(fct, settings)
    mark = watermark(stored, "date")
    rows = rows_after_watermark(fct, "order_date", mark)
    if not carry_history:
        return order_ops.daily_sales_summary(rows, settings)
    days = stored.select(*order_ops.DAILY_METRIC_COLUMNS).unionByName(order_ops.daily_sales_metrics(rows))
    trended = order_ops.with_trends(days, settings).select(*order_ops.DAILY_METRIC_COLUMNS, *order_ops.TREND_COLUMNS)
    return rows_after_watermark(trended, "date", mark)


def skipped_by_watermark(raw_orders: DataFrame, stored_before: DataFrame, since) -> DataFrame:
    """Distinct raw rows arriving at or after ``since`` that the strict
    watermark of ``stored_before`` leaves out, with the reason."""
    mark = watermark(stored_before, "order_date")
    arrived = raw_orders.where(F.col("ingested_at") >= F.lit(since)).dropDuplicates(["order_id", "ingested_at"])
    skipped = arrived.where(F.col("order_date").isNull() | (F.col("order_date") <= mark))
    stored_ids = stored_before.select(F.col("order_id").alias("_sid")).distinct()
    flagged = skipped.join(stored_ids, F.col("order_id") == F.col("_sid"), "left")
    reason = F.when(F.col("order_date").isNull(), "null_date").when(F.col("_sid").isNotNull(), "restated").otherwise("late")
    return flagged.select("order_id", "order_date", "ingested_at", reason.alias("reason"))


# -- exact refresh --------------------------------------------------------------
def differing(new: DataFrame, stored: DataFrame, key: str, aside: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``new`` that ``stored`` lacks or holds with other values, columns ``aside`` not counted.

    Numbers within 0.0001 are the same: sums differ in their last digits with the order of their terms.
    """
    old = stored.select(F.col(key).alias("_key"), F.struct(*new.columns).alias("_old"))
    same = F.col("_key").isNotNull()
    for field in new.schema:
        if field.name not in aside:
            equal = F.col(field.name).eqNullSafe(F.col("_old")[field.name])
            near = F.abs(F.col(field.name) - F.col("_old")[field.name]) <= 0.0001 if isinstance(field.dataType, DoubleType) else F.lit(False)
            same &= equal | F.coalesce(near, F.lit(False))
    return new.join(old, F.col(key) == F.col("_key"), "left").where(~same).select(*new.columns)


def arrived_orders(raw_orders: DataFrame, stored: DataFrame, since, settings: Settings) -> DataFrame:
    """Current version of all orders with a row that arrived at ``since`` or later, and of undated ones, which carry the run's date."""
    arrived = raw_orders.where(F.col("ingested_at") >= F.lit(since)).select("order_id")
    ids = arrived.union(stored.where(F.col("order_year").isNull()).select("order_id"))
    return differing(staging.stg_orders(raw_orders.join(ids, "order_id", "left_semi"), settings), stored, "order_id")


def orders_to_renew(orders: DataFrame, changed: DataFrame, facts: DataFrame, dim_customers: DataFrame | None) -> DataFrame:
    """All orders of buyers whose facts can have changed.

    One order changes the numbers of the buyer's others, so buyers are
    renewed as a whole: those with an order among ``changed`` (``order_id``:
    new, restated or with new lines), now or in the stored ``facts``, and
    those whose segment has moved.  Without ``dim_customers``, segments don't count.
    """
    held = facts.join(changed, "order_id", "left_semi").select("customer_id")
    buyers = orders.join(changed, "order_id", "left_semi").select("customer_id").union(held)
    if dim_customers is not None:
        buyers = buyers.union(_buyers_who_moved(facts, dim_customers))
    return orders.join(buyers.toDF("_buyer"), F.col("customer_id").eqNullSafe(F.col("_buyer")), "left_semi")


def _buyers_who_moved(facts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Buyers whose segment or cohort is another now than in their stored facts."""
    described = facts.select("customer_id", "customer_segment", "acquisition_cohort").distinct()
    now = dim_customers.select(F.col("customer_id").alias("_id"), F.struct("customer_segment", "acquisition_cohort").alias("_now"))
    told = described.join(now, F.col("customer_id") == F.col("_id"), "left")
    return told.where(~(F.col("customer_segment").eqNullSafe(F.col("_now.customer_segment")) & F.col("acquisition_cohort").eqNullSafe(F.col("_now.acquisition_cohort")))).select("customer_id")


def changed_facts(orders: DataFrame, items: DataFrame, products: DataFrame, facts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows of the given orders that the stored ``facts`` lack or hold with other values."""
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    return differing(order_ops.fct_orders(orders, lines, products, dim_customers), facts, "order_id")


def changed_days(changed: DataFrame, facts: DataFrame) -> DataFrame:
    """Days that gain or lose something by ``changed`` facts; a restated order may leave one day for another."""
    left = facts.join(changed.select("order_id"), "order_id", "left_semi")
    return left.select("order_date").union(changed.select("order_date")).distinct().toDF("date")


def renewed_days(facts: DataFrame, days: DataFrame, stored: DataFrame, settings: Settings) -> DataFrame:
    """The daily summary with the given ``days`` (``date``) recomputed from the facts.

    Other days keep their figures; averages and lags reach over both.
    """
    metrics = order_ops.daily_sales_metrics(facts.join(days.withColumnRenamed("date", "order_date"), "order_date", "left_semi"))
    others = stored.select(*order_ops.DAILY_METRIC_COLUMNS).join(days, "date", "left_anti")
    return order_ops.with_trends(others.unionByName(metrics), settings).select(*order_ops.DAILY_METRIC_COLUMNS, *order_ops.TREND_COLUMNS)
