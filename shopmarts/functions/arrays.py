"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_array(ids: Column, names: Column) -> Column:
    """Pair two arrays by position into ``array<struct<product_id, product_name>>``.

    The result is as long as the shorter input (``zip_with`` pads with NULLs,
    so it is cut back) and keeps input order; an empty input gives an empty
    array.
    """
    zipped = F.zip_with(ids, names, lambda i, n: F.struct(i.alias("product_id"), n.alias("product_name")))
    return F.slice(zipped, 1, F.least(F.size(ids), F.size(names)))
