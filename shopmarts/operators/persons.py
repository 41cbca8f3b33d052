"""Persons behind customer accounts: accounts that share an e-mail belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts import settings as S
from shopmarts.operators.customers import customer_order_metrics, delivered, rfm_scores, rfm_segments
from shopmarts.settings import Settings


def account_persons(stg_customers: DataFrame) -> DataFrame:
    """Map every account to its person: ``customer_id``, ``person_id``, ``email``.

    A person's id is the smallest account id with that e-mail.  An account
    without an e-mail, or with an empty one, is a person of its own.
    """
    accounts = stg_customers.select("customer_id", "email")
    first = accounts.where(F.col("email") != "").groupBy("email").agg(F.min("customer_id").alias("_first"))
    return accounts.join(first, "email", "left").select(
        "customer_id", F.coalesce("_first", "customer_id").alias("person_id"), "email"
    )


def merged_customers(persons: DataFrame, stg_orders: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per person with the delivered orders of all its accounts.

    Orders are totalled per account before the join, so a very active account
    is one row there.  Persons without delivered orders get zeros and the
    segment for non-buyers.
    """
    per_account = customer_order_metrics(delivered(stg_orders), settings=settings)
    merged = (
        persons.join(per_account, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.min("email").alias("email"),
            F.count(F.lit(1)).alias("account_count"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("days_since_last_order").alias("days_since_last_order"),
        )
    )
    return rfm_segments(rfm_scores(merged)).select(
        F.col("person_id").alias("customer_id"),
        "email",
        "account_count",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("lifetime_orders"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("lifetime_revenue"),
        F.when(F.col("total_orders").isNull(), S.NO_ORDERS_SEGMENT).otherwise(F.col("customer_segment")).alias("customer_segment"),
    )
