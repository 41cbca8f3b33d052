"""Scores of buying again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shopmarts.operators import repeat_buyers

DAY, END = dt.date(2024, 1, 1), dt.date(2024, 7, 1)


def test_scores_in_a_session_that_has_observed_rows(spark):
    """A session that has counted rows on the way holds state that can't be sent to tasks."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}

    # Made up for the test: buyers 0 to 19 order each month and come back, buyers 20 to 39 order once and don't.
    often = [(c, dt.date(2023, m, 5)) for c in range(20) for m in range(6, 13)] + [(c, dt.date(2024, 2, 1)) for c in range(19)]
    rows = [(c, d, "delivered", 10.0 + c) for c, d in often + [(c, dt.date(2023, 3, 1)) for c in range(20, 40)]]
    orders = spark.createDataFrame(rows, "customer_id long, order_date date, order_status string, total_amount double")
    model = repeat_buyers.learn(orders, [(DAY, END)])
    buyers = spark.createDataFrame([(c,) for c in range(41)], "customer_id long")
    features = repeat_buyers.buyer_features(orders, DAY)
    scores = dict(map(tuple, repeat_buyers.scored(buyers, features, model).select("customer_id", "score").collect()))
    assert len(scores) == 41 and scores[40] == 0.5
    assert min(scores[c] for c in range(20)) > 0.8 and max(scores[c] for c in range(20, 40)) < 0.2
