"""Business rules as column expressions: RFM scores, segments, tiers, classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmarts import settings as S


def rfm_score(value: Column, bounds: Sequence[float], higher_is_better: bool = True) -> Column:
    """Score 5..2 for the first bound met, else 1 (NULL scores 1).

    ``higher_is_better`` compares with ``>=`` (frequency, monetary); otherwise
    with ``<=`` (recency in days).
    """
    expr = None
    for score, bound in zip((5, 4, 3, 2), bounds):
        cond = value >= bound if higher_is_better else value <= bound
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("bigint")


def segment_of(r: Column, f: Column, m: Column, rules=S.SEGMENT_RULES, fallback: str = S.FALLBACK_SEGMENT) -> Column:
    """Name the segment of the first matching rule."""
    expr = None
    for name, (rl, rh), (fl, fh), (ml, mh) in rules:
        cond = r.between(rl, rh) & f.between(fl, fh) & m.between(ml, mh)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback))


def price_tier(price: Column, bounds: Sequence[float] = S.PRICE_TIER_BOUNDS) -> Column:
    """Low below the first bound, Medium up to the second inclusive, High up to
    the third inclusive, Premium otherwise (including NULL)."""
    low, mid, high = bounds
    return (
        F.when(price < low, "Low")
        .when(price.between(low, mid), "Medium")
        .when((price > mid) & (price <= high), "High")
        .otherwise("Premium")
    )


def abc_class(percentile: Column, cuts=S.ABC_CUTS, fallback: str = S.ABC_FALLBACK) -> Column:
    expr = None
    for label, cut in cuts:
        expr = F.when(percentile >= cut, label) if expr is None else expr.when(percentile >= cut, label)
    return expr.otherwise(fallback)
