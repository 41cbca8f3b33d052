"""Ways to expose or store a result: a temporary view, a whole table, a
date-partitioned table or a clustered table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.tables import StoredTable

GRANULARITY = {"day": None, "month": "month", "year": "year"}


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, target: str) -> StoredTable:
    """Replace the table at ``target`` with ``df`` in one atomic commit."""
    store = StoredTable(df.sparkSession, target)
    store.replace(df)
    return store


def write_partitioned(df: DataFrame, target: str, date_col: str, granularity: str = "day", sort_cols: Sequence[str] = ()) -> StoredTable:
    """Store ``df`` split by ``date_col`` (one folder per day, month or year).

    For a coarser granularity the partition column is ``<date_col>_<granularity>``,
    the first day of the period, so readers can still prune by period.
    """
    unit = GRANULARITY[granularity]
    if unit is None:
        pcol, out = date_col, df
    else:
        pcol = f"{date_col}_{granularity}"
        out = df.withColumn(pcol, F.trunc(F.col(date_col), unit))
    store = StoredTable(df.sparkSession, target, pcol)
    store.replace(out, sort_cols)
    return store


def write_clustered(df: DataFrame, target: str, cols: Sequence[str]) -> StoredTable:
    """Store ``df`` with rows of close ``cols`` values in the same files, so
    Parquet min/max statistics let filtered reads skip the other files."""
    store = StoredTable(df.sparkSession, target)
    store.replace(df, cols)
    return store
