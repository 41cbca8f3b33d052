"""Each model against its reference SQL, run by DuckDB over the same landing tables."""

from __future__ import annotations

import pytest

from shopmarts.plans import jobs
from shopmarts.sql import NAMES, reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_views


def _spark_result(spark, sf, name):
    if name == "customer_segments_counts":
        df = jobs.customer_segments(spark, sf)
        return df.drop("revenue_25th_percentile", "revenue_median", "revenue_75th_percentile")
    return getattr(jobs, name)(spark, sf)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = _spark_result(spark, sf001, name)
    rel = duck_sf001.sql(reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)


# The small copy with NULLs, repeated rows and repeated keys.
ODD_NAMES = list(NAMES)


@pytest.fixture(scope="module")
def duck_odd():
    return duck_views(data_dir("odd"))


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    odd = data_dir("odd")
    df = _spark_result(spark, odd, name)
    rel = duck_odd.sql(reference_sql(name))
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
