"""Chance that a buyer orders again within half a year.

The model is a logistic regression on order history.  It learns from earlier
half-years, whose outcome is known on the day of scoring, and is then applied
to the history up to that day, so nothing later can influence a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.customers import delivered

#: Days before the scoring day over which orders are counted, each a feature of its own.
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ("orders", "revenue", "recency", "tenure", "pace", *(f"orders_{d}" for d in RECENT_DAYS))


def buyer_features(stg_orders: DataFrame, day: dt.date) -> DataFrame:
    """One row per buyer with delivered orders dated before ``day``; no feature is NULL."""
    age = F.datediff(F.lit(day), F.col("order_date"))
    history = delivered(stg_orders).where((age > 0) & F.col("customer_id").isNotNull()).withColumn("_age", age)
    totals = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("_revenue"),
        F.min("_age").alias("_last"),
        F.max("_age").alias("_first"),
        *(F.log1p(F.count_if(F.col("_age") <= d)).alias(f"orders_{d}") for d in RECENT_DAYS),
    )
    return totals.select(
        "customer_id",
        F.log1p("_orders").alias("orders"),
        F.log1p(F.greatest(F.col("_revenue"), F.lit(0.0))).alias("revenue"),
        F.log1p("_last").alias("recency"),
        F.log1p("_first").alias("tenure"),
        F.log(F.col("_orders") / F.col("_first")).alias("pace"),
        *(f"orders_{d}" for d in RECENT_DAYS),
    )


def bought_between(buyers: DataFrame, stg_orders: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Add ``bought``: whether the buyer has a delivered order from ``first`` up to, not including, ``end``."""
    dated = (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end))
    again = delivered(stg_orders).where(dated).select("customer_id").distinct().withColumn("_again", F.lit(True))
    return buyers.join(again, "customer_id", "left").withColumn("bought", F.coalesce("_again", F.lit(False))).drop("_again")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def learn(stg_orders: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> LogisticRegressionModel | None:
    """Fit the model on the buyers of each period (start, end); None when no period has a buyer."""
    rows = None
    for first, end in periods:
        period = bought_between(buyer_features(stg_orders, first), stg_orders, first, end)
        rows = period if rows is None else rows.unionByName(period)
    labelled = _vectors(rows).select("features", F.col("bought").cast("double").alias("label"))
    if labelled.isEmpty():
        return None
    return LogisticRegression(regParam=0.001, maxIter=50).fit(labelled)


def scored(buyers: DataFrame, features: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``score`` to ``buyers``; 0.5 where there is no model or no earlier order to judge by."""
    if model is None:
        return buyers.withColumn("score", F.lit(0.5))
    # Only numbers go to the tasks: a fitted model holds the session it was fitted in.
    terms = (F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True))
    chance = 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))
    chances = features.select("customer_id", chance.alias("_chance"))
    return buyers.join(chances, "customer_id", "left").withColumn("score", F.coalesce("_chance", F.lit(0.5))).drop("_chance")
