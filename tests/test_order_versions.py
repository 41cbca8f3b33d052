"""Orders as each of several runs saw them, sorted out in one pass."""

from __future__ import annotations

import datetime as dt

from shopmarts.operators import staging
from shopmarts.settings import Settings
from shopmarts.sources.schemas import LANDING_SCHEMAS


def _order(order_id, status, arrived, date=dt.date(2024, 1, 5), customer=1):
    values = {"order_id": order_id, "customer_id": customer, "order_date": date, "order_status": status, "total_amount": 10.0, "ingested_at": arrived}
    return tuple(values.get(f.name) for f in LANDING_SCHEMAS["shop_orders"].fields)


def test_order_versions_equal_the_orders_of_each_run(spark):
    def day(month, number):
        return dt.datetime(2024, month, number, tzinfo=dt.timezone.utc)

    rows = [
        _order(1, "pending", day(1, 5)),
        _order(1, "shipped", day(1, 20)),
        _order(1, " Delivered ", day(2, 1)),  # arrives with the run: the next one sees it
        _order(1, " Delivered ", day(2, 1)),
        _order(2, "delivered", day(2, 10), date=None),
        _order(3, "delivered", day(3, 2), customer=None),
        _order(4, "delivered", day(4, 2)),
    ]
    orders = spark.createDataFrame(rows, LANDING_SCHEMAS["shop_orders"])
    runs = [Settings.for_day(dt.date(2024, month, 1)) for month in (2, 3, 4)]
    for last in ([], [None]):
        versions = staging.clean_orders(staging.order_versions(orders, [*(r.run_ts for r in runs), *last]), kept=("_since", "_until"))
        for position, run in enumerate([*runs, *(Settings() for _ in last)]):
            arrived = orders.where(orders.ingested_at < run.run_ts)
            found = staging.dated_by_run(staging.versions_at(versions, position), run).select(*staging.STG_ORDER_COLUMNS)
            assert sorted(found.collect(), key=str) == sorted(staging.stg_orders(arrived, run).collect(), key=str)
    assert versions.where("order_id = 1").count() == 2
