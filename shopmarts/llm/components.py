"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b``.  Each round hangs every node under
    the smallest node near it, so the longest path halves.  A node with very
    many links is no problem: minima are combined before the shuffle, and they
    are stored, so that Spark can split the joins.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check == before or not check[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = check
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least_neighbours")
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = stored(edges, "large_stars")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
        hung = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(hung.union(least).distinct(), "small_stars")
