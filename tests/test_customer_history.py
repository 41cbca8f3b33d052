"""Order history carried over refreshes, segments over time, merged accounts and repeat buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmarts.operators import incremental, orders, persons, repeat_buyers
from shopmarts.plans import runs
from shopmarts.settings import Settings
from tests.conftest import data_dir

D = dt.date


def test_sequences_go_on_after_the_rows_that_stay(spark):
    stored = spark.createDataFrame(
        [(1, 7, 1), (2, 7, 2), (3, None, 4), (4, 8, 5)], "order_id long, customer_id long, customer_order_sequence long"
    )
    # Order 2 is restated: its stored number no longer counts.
    new = spark.createDataFrame([(2, 7, 1), (5, 7, 2), (6, None, 1), (7, 9, 1)], stored.schema)
    got = {r.order_id: r.customer_order_sequence for r in incremental.continue_sequences(new, stored).collect()}
    assert got == {2: 2, 5: 3, 6: 5, 7: 1}


def test_daily_trends_reach_back_into_stored_days(spark):
    sf = data_dir("sf0.001")
    plain = {r.date: r for r in runs.daily_sales_incremental(spark, sf).collect()}
    carried = {r.date: r for r in runs.daily_sales_carry_history(spark, sf).collect()}
    assert plain.keys() == carried.keys()
    days = sorted(carried)
    new = [d for d in days if carried[d].last_updated_at != carried[days[0]].last_updated_at]
    assert new and all(carried[d] == plain[d] for d in days if d < new[0])
    for d in new:
        before = [carried[x].total_revenue for x in days[: days.index(d) + 1]]
        assert abs(carried[d].revenue_7day_avg - sum(before[-7:]) / 7) < 1e-6
        assert (carried[d].prev_day_revenue, carried[d].prev_week_revenue) == (before[-2], before[-8])
        assert carried[d].new_customers <= plain[d].new_customers
    assert plain[new[0]].prev_day_revenue is None


def test_accounts_with_one_email_are_one_person(spark):
    accounts = spark.createDataFrame([(3, "a@x"), (1, "a@x"), (2, None), (4, None), (5, ""), (6, "")], "customer_id long, email string")
    mapped = persons.account_persons(accounts)
    assert {r.customer_id: r.person_id for r in mapped.collect()} == {3: 1, 1: 1, 2: 2, 4: 4, 5: 5, 6: 6}
    sales = spark.createDataFrame(
        [(1, 1, D(2024, 1, 1), "delivered", 10.0), (2, 3, D(2024, 12, 30), "delivered", 5.0), (3, 3, D(2024, 12, 30), "pending", 5.0), (4, 2, D(2024, 5, 1), "delivered", None), (5, 99, D(2024, 5, 1), "delivered", 9.0)],
        "order_id long, customer_id long, order_date date, order_status string, total_amount double",
    )
    got = {r.customer_id: r for r in persons.merged_customers(mapped, sales).collect()}
    assert tuple(got[1])[:5] == (1, "a@x", 2, 2, 15.0)
    assert tuple(got[2])[:5] == (2, None, 1, 1, 0.0)
    assert got[5].customer_segment == "No Orders" and sum(r.account_count for r in got.values()) == 6


def test_days_compared_before_and_after(spark):
    schema = "date date, total_orders long, total_revenue double, new_customers long"
    old = spark.createDataFrame([(D(2024, 1, 1), 1, 2.0, 1), (D(2024, 1, 2), 1, 2.0, 0)], schema)
    new = spark.createDataFrame([(D(2024, 1, 2), 2, 5.0, 1), (D(2024, 1, 3), 1, 1.0, 0)], schema)
    got = {tuple(r) for r in orders.compare_days(old, new).collect()}
    assert got == {(D(2024, 1, 1), 1, None, 2.0, None, 1, None), (D(2024, 1, 2), 1, 2, 2.0, 5.0, 0, 1), (D(2024, 1, 3), None, 1, None, 1.0, None, 0)}


def test_scores_rank_those_who_buy_again_higher(spark):
    rows = runs.predict_repeat_buyers(spark, data_dir("sf0.01")).toPandas()
    assert rows.score.between(0, 1).all() and rows.customer_id.is_unique
    ranks, n = rows.score.rank(), rows.bought.sum()
    assert (ranks[rows.bought].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) > 0.58


def test_no_history_scores_even(spark):
    none = spark.createDataFrame([], "order_id long, customer_id long, order_date date, order_status string, total_amount double")
    model = repeat_buyers.learn(none, [(D(2024, 1, 1), D(2024, 7, 1))])
    buyers = spark.createDataFrame([(1,)], "customer_id long")
    got = repeat_buyers.scored(buyers, repeat_buyers.buyer_features(none, Settings().as_of), model).collect()
    assert [r.score for r in got] == [0.5]
