"""Retail marts on Spark.

Plain functions from DataFrames to DataFrames that clean raw shop exports
(customers, orders, order lines, products, a job log) into a star schema
and compute customer segments, product rankings, cohorts, daily trends,
incremental loads, type-2 history and data-quality checks.
"""

from shopmarts.settings import Settings

__all__ = ["Settings"]
