"""Rankings and sequences that stay distributed.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row to one task, and a window per customer does the same for a customer
with a third of all orders.  Here rows are sorted once over all tasks, each
task numbers its own range, and the counts of the ranges before are carried
over in a table with one row per range and group.  A group of any size, and a
value that very many rows share, are thus split over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.sources.workspace import prepare_checkpoints, stored


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so every later read sees
    the same values (and the lineage is cut)."""
    prepare_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, group: str, order: Sequence[str], out: str, total: str | None = None, about: DataFrame | None = None) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... by the columns ``order``, NULLs first.

    NULL is a group of its own.  ``total`` adds the group's number of rows.
    ``about`` describes groups: its other columns are added to the rows of the
    ``group`` it names, NULL where it has none.  They travel with the groups'
    counts, so the rows themselves are not shuffled again for them.
    The input is computed once: its sorted rows are stored with their place,
    which Spark counts up within each task.
    """
    keys = [group, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # The upper bits of a place are the number of its task, and so of its range.
    ranges = stored(placed, "numbered_rows").withColumn("_range", F.shiftright("_at", 33))
    counts = ranges.groupBy(F.col(group).alias("_group"), "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    ranges_of_group = Window.partitionBy("_group").orderBy("_range")
    earlier = F.coalesce(F.sum("_n").over(ranges_of_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.sum("_n").over(ranges_of_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = counts.select("_group", F.col("_range").alias("_in"), (earlier + 1 - F.col("_first")).alias("_shift"), whole.alias("_total"))
    if about is not None:
        starts = starts.join(about.withColumnRenamed(group, "_described"), F.col("_group") == F.col("_described"), "left").drop("_described")
    both = ranges.join(starts, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    result = both.withColumn(out, F.col("_at") + F.col("_shift"))
    result = result.withColumn(total, F.col("_total")) if total else result
    return result.drop("_at", "_range", "_group", "_in", "_shift", "_total")


class Rank(NamedTuple):
    """Rank by ``value``; with ``ties``, equal values share the lowest rank.  NULL is the smallest value."""

    value: str
    descending: bool = True
    ties: bool = False


def ranked(df: DataFrame, by: str, ranks: dict[str, Rank], total: str) -> DataFrame:
    """``df`` with one column per entry of ``ranks``, and its number of rows as ``total``.

    Equal values are in order of ``by``, which is unique.  All rankings are
    sorted together, as one long table of ranking, value and id.  ``df`` is
    read twice and must give the same values each time.
    """

    def entry(name: str, rank: Rank):
        value = F.col(rank.value).cast("double")
        known = value.isNotNull()
        key = (F.lit(0.0) - value, ~known) if rank.descending else (value, known)
        return F.struct(F.lit(name).alias("ranking"), key[1].alias("later"), key[0].alias("key"), F.col(by).alias("id"))

    entries = df.select(F.inline(F.array(*(entry(name, rank) for name, rank in ranks.items()))))
    places = numbered(entries, "ranking", ("later", "key", "id"), "place", "rows")
    if tied := [name for name, rank in ranks.items() if rank.ties]:
        places = stored(places, "ranked_values")
        value = [F.col(c).alias(f"_{c}") for c in ("ranking", "later", "key")]
        least = places.where(F.col("ranking").isin(tied)).groupBy(*value).agg(F.min("place").alias("least"))
        same = (F.col("ranking") == F.col("_ranking")) & (F.col("later") == F.col("_later")) & F.col("key").eqNullSafe(F.col("_key"))
        places = places.join(least, same, "left").withColumn("place", F.coalesce("least", "place"))
    wide = places.groupBy(F.col("id").alias("_id")).agg(
        F.max("rows").alias(total), *(F.max(F.when(F.col("ranking") == name, F.col("place"))).alias(name) for name in ranks)
    )
    return df.join(wide, F.col(by) == F.col("_id")).drop("_id")
