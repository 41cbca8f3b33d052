"""Data-quality checks.

Each check returns the offending rows as a lazy DataFrame; an empty result
is a pass.  Summaries turn checks into one row per test with a failure
count, computed by Spark so only counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts import settings as S
from shopmarts.settings import Settings


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` with their counts; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def check_between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with a non-NULL value outside the inclusive bounds."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(low, high))


def check_revenue_positive(fct: DataFrame) -> DataFrame:
    """Orders whose amount is zero or negative; NULL passes."""
    return fct.where(F.col("total_amount") <= 0).select("order_id", "total_amount")


def _failure_row(name: str, failures: DataFrame) -> DataFrame:
    """Count a check's offending rows into one (test_name, failures) row."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_tests(customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The thirteen declared tests of the landing tables, on raw rows."""
    tables = {"customer_accounts": customers, "shop_orders": orders, "order_lines": lines, "products": products}
    not_null = [
        ("customer_accounts", "customer_id"),
        ("customer_accounts", "email"),
        ("shop_orders", "order_id"),
        ("shop_orders", "customer_id"),
        ("order_lines", "order_item_id"),
        ("products", "product_id"),
    ]
    unique = [
        ("customer_accounts", "customer_id"),
        ("customer_accounts", "email"),
        ("shop_orders", "order_id"),
        ("order_lines", "order_item_id"),
        ("products", "product_id"),
    ]
    frames = [_failure_row(f"not_null_{t}_{c}", check_not_null(tables[t].select(c), c)) for t, c in not_null]
    frames += [_failure_row(f"unique_{t}_{c}", check_unique(tables[t].select(c), c)) for t, c in unique]
    frames.append(
        _failure_row("relationships_shop_orders_customer_id", check_relationships(orders.select("customer_id"), "customer_id", customers, "customer_id"))
    )
    frames.append(_failure_row("relationships_order_lines_order_id", check_relationships(lines.select("order_id"), "order_id", orders, "order_id")))
    return with_status(_union(frames))


def row_checks() -> dict[str, dict[str, Column]]:
    """Per mart, the tests that look at one row at a time, as conditions that no row should meet.

    A build counts these while it writes the tables.
    """
    rate = F.col("retention_rate")
    return {
        "customer_segments": {f"not_null_customer_segments_{c}": F.col(c).isNull() for c in ("customer_count", "total_revenue")},
        "product_performance": {"not_null_product_performance_category": F.col("category").isNull()},
        "cohort_analysis": {
            "not_null_cohort_analysis_acquisition_cohort": F.col("acquisition_cohort").isNull(),
            "not_null_cohort_analysis_retention_rate": rate.isNull(),
            "between_cohort_analysis_retention_rate": rate.isNotNull() & ~rate.between(0, 100),
        },
        "daily_sales_summary": {f"not_null_daily_sales_summary_{c}": F.col(c).isNull() for c in ("date", "total_revenue")},
        "fct_orders": {"revenue_positive": F.col("total_amount") <= 0},
    }


def mart_tests(
    customer_segments: DataFrame, product_performance: DataFrame, cohort_analysis: DataFrame, daily: DataFrame, fct: DataFrame, dim_customers: DataFrame, counted: Mapping[str, int] | None = None
) -> DataFrame:
    """The declared and hand-written tests of the built marts.

    ``counted`` has failures known from writing the tables; those tests read nothing.
    """
    counted = counted or {}
    spark = fct.sparkSession
    type_ok = daily.schema["total_revenue"].dataType == T.DoubleType()
    frames = [
        _failure_row(
            "accepted_values_customer_segments_customer_segment",
            check_accepted_values(customer_segments, "customer_segment", S.SEGMENT_NAMES),
        ),
        _failure_row(
            "accepted_values_product_performance_abc_class", check_accepted_values(product_performance, "abc_class", S.ABC_CLASSES)
        ),
        _failure_row("unique_daily_sales_summary_date", check_unique(daily, "date")),
        spark.createDataFrame([("type_daily_sales_summary_total_revenue", 0 if type_ok else 1)], "test_name string, failures bigint"),
        _failure_row("segment_distribution", missing_segments_of(dim_customers)),
    ]
    tables = {"customer_segments": customer_segments, "product_performance": product_performance, "cohort_analysis": cohort_analysis, "daily_sales_summary": daily, "fct_orders": fct}
    checks = [(name, tables[table].where(broken)) for table, tests in row_checks().items() for name, broken in tests.items()]
    frames += [_failure_row(name, rows) for name, rows in checks if name not in counted]
    if counted:
        frames.append(spark.createDataFrame(list(counted.items()), "test_name string, failures bigint"))
    return with_status(_union(frames))


def missing_segments_of(dim_customers: DataFrame) -> DataFrame:
    from shopmarts.operators.customers import missing_segments

    return missing_segments(dim_customers)


def _check(df: DataFrame, figure, table: str, check_type: str, name: str) -> DataFrame:
    return df.agg(figure.cast("bigint").alias("failing_records")).select(
        F.lit(table).alias("table_name"), F.lit(check_type).alias("check_type"), F.lit(name).alias("check_name"), "failing_records"
    )


def dq_completeness(df: DataFrame, col: str, table: str = "orders", name: str = "order_amount_null") -> DataFrame:
    """Rows whose ``col`` is NULL, as one check row."""
    return _check(df, F.count_if(F.col(col).isNull()), table, "completeness", name)


def dq_uniqueness(df: DataFrame, col: str, table: str = "customers", name: str = "duplicate_emails") -> DataFrame:
    """Rows minus distinct non-NULL values of ``col`` (each NULL counts as a surplus row)."""
    return _check(df, F.count(F.lit(1)) - F.count_distinct(col), table, "uniqueness", name)


def dq_consistency(df: DataFrame, condition, table: str = "revenue", name: str = "negative_revenue") -> DataFrame:
    """Rows meeting the failure ``condition``."""
    return _check(df, F.count_if(condition), table, "consistency", name)


def dq_freshness(df: DataFrame, col: str, as_of, table: str = "orders", name: str = "data_freshness") -> DataFrame:
    """Age in days of the newest ``col`` at ``as_of`` (NULL for an empty table)."""
    return _check(df, F.datediff(F.lit(as_of), F.max(col)), table, "freshness", name)


def data_quality_dashboard(fct: DataFrame, dim_customers: DataFrame, daily: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Completeness, uniqueness, consistency and freshness with status and severity."""
    checks = _union(
        [
            dq_completeness(fct, "total_amount"),
            dq_uniqueness(dim_customers, "email"),
            dq_consistency(daily, F.col("total_revenue") < 0),
            dq_freshness(fct, "order_date", settings.as_of),
        ]
    ).withColumn("failing_records", F.col("failing_records").cast("bigint"))
    fr = F.col("failing_records")
    is_fresh = F.col("check_type") == "freshness"
    status = F.when(is_fresh & (fr <= 1), "PASS").when(~is_fresh & (fr == 0), "PASS").otherwise("FAIL")
    high = (
        (is_fresh & (fr > 3))
        | ((F.col("check_type") == "completeness") & (fr > 100))
        | ((F.col("check_type") == "consistency") & (fr > 0))
    )
    severity = F.when(high, "HIGH").when(fr > 0, "MEDIUM").otherwise("LOW")
    return checks.select(
        "table_name",
        "check_type",
        "check_name",
        "failing_records",
        F.lit(settings.run_ts).alias("check_timestamp"),
        status.alias("status"),
        severity.alias("severity"),
    )


def schema_conformance(tables: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """Declared columns that are missing or typed differently, and landed columns not declared."""
    rows = []
    for name, schema in declared.items():
        actual = {f.name: f.dataType.simpleString() for f in tables[name].schema.fields}
        expected = {f.name: f.dataType.simpleString() for f in schema.fields}
        for col, typ in expected.items():
            if actual.get(col) != typ:
                rows.append((name, col, typ, actual.get(col)))
        for col, typ in actual.items():
            if col not in expected:
                rows.append((name, col, None, typ))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, expected_type string, actual_type string")
