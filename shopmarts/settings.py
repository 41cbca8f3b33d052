"""Run parameters and business rules.

Every threshold and label the marts use lives here, so a team can change a
rule in one place.  ``as_of`` and ``run_ts`` replace reads of the wall clock:
a run is reproducible because its "today" is a parameter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# Accepted order status values after trimming and lower-casing.
ORDER_STATUSES = ("delivered", "shipped", "cancelled", "pending", "returned", "processing")

# RFM score thresholds, best score first: a value meeting the first bound
# scores 5, the second 4, the third 3, the fourth 2; anything else (or NULL) 1.
RECENCY_DAYS_MAX = (30, 60, 90, 180)
FREQUENCY_ORDERS_MIN = (10, 5, 3, 2)
MONETARY_REVENUE_MIN = (1000, 500, 200, 100)

# Segment rules, checked from the top; the first match wins.
# Each rule gives inclusive (low, high) bounds on the recency, frequency and
# monetary scores.  "Cannot Lose Them" can never match because "At Risk"
# above it already covers every such customer; order is part of the rule.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (3, 5)),
    ("New Customers", (4, 5), (1, 2), (1, 5)),
    ("Potential Loyalists", (3, 5), (2, 5), (1, 2)),
    ("At Risk", (1, 2), (3, 5), (3, 5)),
    ("Cannot Lose Them", (1, 2), (4, 5), (4, 5)),
    ("Hibernating", (1, 3), (1, 2), (1, 2)),
)
FALLBACK_SEGMENT = "Others"
NO_ORDERS_SEGMENT = "No Orders"
SEGMENT_NAMES = tuple(r[0] for r in SEGMENT_RULES) + (FALLBACK_SEGMENT,)
REQUIRED_SEGMENTS = ("Champions", "Loyal Customers", "New Customers")

# Price tier bounds: Low below 50, Medium 50..200, High above 200 up to 500,
# Premium otherwise (NULL price included).
PRICE_TIER_BOUNDS = (50.0, 200.0, 500.0)

# ABC classes by revenue percent rank: A from 0.8, B from 0.6, else C.
ABC_CUTS = (("A", 0.8), ("B", 0.6))
ABC_FALLBACK = "C"
NO_SALES_CLASS = "No Sales"
ABC_CLASSES = ("A", "B", "C", NO_SALES_CLASS)
UNSOLD_RANK = 999

# Line totals may differ from quantity x unit price by at most this much.
LINE_TOTAL_TOLERANCE = 0.01


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters of one run.

    ``as_of`` is the business date used for recency, tenure and freshness;
    ``run_ts`` stamps the rows a run writes.  Both default to the start of
    2025 so that results are repeatable.
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime(2025, 1, 1, tzinfo=UTC))
    top_k: int = 3
    approx_accuracy: int = 10000
    job_marker: str = "mart_"
    job_window_hours: int = 24

    @staticmethod
    def for_day(day: dt.date) -> "Settings":
        """Settings of a run made at midnight UTC of ``day``."""
        return Settings(as_of=day, run_ts=_utc_midnight(day))
