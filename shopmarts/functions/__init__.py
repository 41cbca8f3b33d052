"""Column builders: reusable expressions that stay inside Spark's codegen."""

from shopmarts.functions.arrays import product_array
from shopmarts.functions.dates import first_of_month, month_diff, quarter_diff, sunday_week_of_year, week_diff, year_diff
from shopmarts.functions.numeric import round_half_away, safe_ratio
from shopmarts.functions.scoring import abc_class, price_tier, rfm_score, segment_of
from shopmarts.functions.text import strip_ws

__all__ = [
    "abc_class",
    "first_of_month",
    "month_diff",
    "price_tier",
    "product_array",
    "quarter_diff",
    "rfm_score",
    "round_half_away",
    "safe_ratio",
    "segment_of",
    "strip_ws",
    "sunday_week_of_year",
    "week_diff",
    "year_diff",
]
