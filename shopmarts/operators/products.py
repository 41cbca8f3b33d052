"""Product analytics: sales per product, global ranks, ABC classes and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts import settings as S
from shopmarts.functions import abc_class, product_array, safe_ratio
from shopmarts.operators.ranking import Rank, frozen, ranked
from shopmarts.settings import Settings


def delivered_lines(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Lines of delivered orders with the order's date and buyer."""
    orders = stg_orders.where(F.col("order_status") == "delivered").select("order_id", "order_date", "customer_id")
    return stg_items.join(orders, "order_id")


def sold_lines(delivered: DataFrame, stg_products: DataFrame, product_cols) -> DataFrame:
    """Delivered lines whose product is in the catalogue, with the requested product columns."""
    return delivered.join(stg_products.select("product_id", *product_cols), "product_id")


def product_sales(delivered: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Delivered volume, revenue, buyers, cost, profit and selling span per product.

    Lines are first combined per (product, order) - an order has one buyer -
    so the distinct order count becomes a row count and only the buyer count
    stays distinct.  Totals are joined to the catalogue, never single lines:
    a product on every tenth line is combined before any shuffle on its id.
    """
    per_order = delivered.groupBy("product_id", "order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("order_date").alias("order_date"),
        F.sum("quantity").alias("_quantity"),
        F.sum("total_price").alias("_revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
    )
    return (
        per_order.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("_quantity").alias("total_quantity_sold"),
            F.sum("_revenue").alias("total_revenue"),
            (F.sum("_price_sum") / F.sum("_price_n")).alias("avg_selling_price"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
        .join(stg_products.select("product_id", "cost"), "product_id")
        .withColumn("total_cost", F.col("total_quantity_sold") * F.col("cost"))
        .drop("cost")
        .withColumns(
            {
                "total_profit": F.col("total_revenue") - F.col("total_cost"),
                "days_selling": F.datediff("last_sale_date", "first_sale_date").cast("bigint"),
            }
        )
    )


PRODUCT_RANKS = {
    "revenue_rank": Rank("total_revenue"),
    "quantity_rank": Rank("total_quantity_sold"),
    "profit_rank": Rank("total_profit"),
    # From the smallest up, for the percentile.
    "revenue_position": Rank("total_revenue", descending=False, ties=True),
}


def product_rankings(sales: DataFrame) -> DataFrame:
    """Global ranks, 1 for the largest value, NULLs last, ties by product id; and what :func:`abc_classification` needs."""
    return ranked(frozen(sales), "product_id", PRODUCT_RANKS, total="ranked_products")


def abc_classification(rankings: DataFrame) -> DataFrame:
    """Percent rank of revenue (ties share the lowest rank, NULL first) and class A, B or C."""
    n = F.col("ranked_products")
    pct = F.when(n > 1, (F.col("revenue_position") - 1) / (n - 1)).otherwise(F.lit(0.0))
    return rankings.withColumn("revenue_percentile", pct.cast("double")).withColumn("abc_class", abc_class(F.col("revenue_percentile")))


def sales_velocity(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "daily_velocity", safe_ratio(F.col("total_quantity_sold").cast("double"), F.col("days_selling").cast("double"), 0.0)
    )


PERFORMANCE_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "price_tier",
    "total_orders",
    "total_quantity_sold",
    "total_revenue",
    "avg_selling_price",
    "unique_customers",
    "total_cost",
    "total_profit",
    "first_sale_date",
    "last_sale_date",
    "days_selling",
    "revenue_rank",
    "quantity_rank",
    "profit_rank",
    "revenue_percentile",
    "daily_velocity",
    "abc_class",
)


def int_product_performance(stg_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """One ranked and classed row per product with delivered sales."""
    ranks = product_rankings(product_sales(delivered_lines(stg_items, stg_orders), stg_products))
    scored = sales_velocity(abc_classification(ranks))
    attrs = stg_products.select("product_id", "product_name", "category", "brand", "price_tier")
    return scored.join(attrs, "product_id").select(*PERFORMANCE_COLUMNS)


DIM_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "price",
    "cost",
    "margin_amount",
    "margin_percentage",
    "price_tier",
    "total_orders",
    "total_quantity_sold",
    "total_revenue",
    "total_profit",
    "abc_class",
    "revenue_rank",
    "daily_velocity",
    "last_updated_at",
)


def dim_products(stg_products: DataFrame, performance: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every product with sales metrics; unsold products get zeros, 'No Sales' and rank 999."""
    p = performance.select(
        "product_id",
        *[F.col(c).alias(f"_{c}") for c in ("total_orders", "total_quantity_sold", "total_revenue", "total_profit", "abc_class", "revenue_rank", "daily_velocity")],
    )
    return stg_products.join(p, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "cost",
        "margin_amount",
        "margin_percentage",
        "price_tier",
        F.coalesce("_total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_total_quantity_sold", F.lit(0)).cast("bigint").alias("total_quantity_sold"),
        F.coalesce("_total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("_total_profit", F.lit(0.0)).alias("total_profit"),
        F.coalesce("_abc_class", F.lit(S.NO_SALES_CLASS)).alias("abc_class"),
        F.coalesce("_revenue_rank", F.lit(S.UNSOLD_RANK)).cast("bigint").alias("revenue_rank"),
        F.coalesce("_daily_velocity", F.lit(0.0)).alias("daily_velocity"),
        F.lit(settings.run_ts).alias("last_updated_at"),
    )


def top_products(df: DataFrame, keys, order, fields, k: int = 3, out: str = "top_products") -> DataFrame:
    """Ordered array of the first ``k`` rows of each group by ``order``.

    The rank filter runs before the shuffle (window group limit), so each
    task sends at most ``k`` rows per group and the collected array is
    bounded by ``k``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    best = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    collected = best.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("_pos"), *[F.col(f) for f in fields]))).alias("_top"))
    return collected.select(*keys, F.transform("_top", lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(out))


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in keys])


def product_performance(dim: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Summary by category and ABC class with each group's best-ranked products."""
    keys = ["category", "abc_class"]
    summary = dim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("total_revenue").alias("category_revenue"),
        F.sum("total_quantity_sold").cast("bigint").alias("category_quantity"),
        F.sum("total_profit").alias("category_profit"),
        F.avg("margin_percentage").alias("avg_margin_percentage"),
        F.avg("daily_velocity").alias("avg_daily_velocity"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.count_if(F.col("total_orders") > 0).alias("active_products"),
    )
    top = top_products(dim, keys, [F.col("revenue_rank").asc(), F.col("product_id").asc()], ["product_name", "total_revenue", "revenue_rank"], settings.top_k)
    return _null_safe_join(summary, top, keys).withColumn("last_updated_at", F.lit(settings.run_ts))


def top_products_by_brand(dim: DataFrame, k: int = 3) -> DataFrame:
    sold = dim.where(F.col("abc_class") != S.NO_SALES_CLASS)
    summary = sold.groupBy("brand").agg(F.count(F.lit(1)).alias("product_count"), F.sum("total_revenue").alias("brand_revenue"))
    top = top_products(sold, ["brand"], [F.col("total_revenue").desc(), F.col("product_id").asc()], ["product_id", "product_name", "total_revenue"], k)
    return _null_safe_join(summary, top, ["brand"])


def product_pairs(lists: DataFrame, ids: str = "ids", names: str = "names") -> DataFrame:
    """Pair id and name lists by position, cut to the shorter list."""
    return lists.withColumn("pairs", product_array(F.col(ids), F.col(names)))


def price_tier_revenue(sold: DataFrame) -> DataFrame:
    """Delivered lines, units, revenue, cost and profit per category and tier."""
    return (
        sold.groupBy("category", "price_tier")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_price").alias("revenue"),
            F.sum(F.col("quantity") * F.col("cost")).alias("cost"),
        )
        .withColumn("profit", F.col("revenue") - F.col("cost"))
    )


def category_daily_sales(sold: DataFrame) -> DataFrame:
    return sold.groupBy("order_date", "category").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"),
    )


def negative_margin_products(stg_products: DataFrame, delivered: DataFrame) -> DataFrame:
    units = delivered.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    neg = stg_products.where(F.col("margin_amount") < 0).select("product_id", "product_name", "category", "price", "cost", "margin_amount")
    return (
        neg.join(units, "product_id", "left")
        .withColumn("units_sold", F.coalesce("_units", F.lit(0)).cast("bigint"))
        .withColumn("lost_profit", F.col("units_sold") * F.col("margin_amount"))
        .drop("_units")
    )


def line_discrepancy_summary(stg_items: DataFrame) -> DataFrame:
    flagged = F.col("price_discrepancy_flag")
    return (
        stg_items.groupBy("product_id")
        .agg(
            F.count_if(flagged).alias("flagged_lines"),
            F.count(F.lit(1)).alias("total_lines"),
            F.sum(F.when(flagged, F.col("total_price") - F.col("calculated_total_price"))).alias("net_difference"),
        )
        .where(F.col("flagged_lines") > 0)
    )


def category_revenue_quartiles_approx(performance: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = performance.where(F.col("total_revenue").isNotNull())
    q = F.percentile_approx("total_revenue", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"), q.alias("_q")).select(
        "category", "product_count", F.col("_q")[0].alias("revenue_p25"), F.col("_q")[1].alias("revenue_p50"), F.col("_q")[2].alias("revenue_p75")
    )


def product_affinity_by_category(sold: DataFrame) -> DataFrame:
    """How many orders each two categories share, ranked within the first.

    Orders are reduced to their set of categories, and equal sets are counted
    before any pair is formed.
    """
    sets = sold.where("category is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    counted = sets.where(F.size("categories") > 1).groupBy("categories").agg(F.count("*").alias("n"))
    one = counted.select("n", "categories", F.explode("categories").alias("category"))
    pairs = one.select("n", "category", F.explode("categories").alias("other_category")).where("category != other_category")
    shared = pairs.groupBy("category", "other_category").agg(F.sum("n").alias("order_count"))
    best = Window.partitionBy("category").orderBy(F.desc("order_count"), "other_category")
    return shared.withColumn("affinity_rank", F.row_number().over(best).cast("bigint"))


SEGMENT_PRODUCT_MIX = """
WITH per_order AS (
    SELECT customer_segment, category, abc_class, customer_id, order_id, sum(quantity) AS quantity, sum(revenue) AS revenue
    FROM {lines} JOIN int_customer_order_history USING (customer_id) JOIN int_product_performance USING (product_id)
    GROUP BY ALL
), per_buyer AS (
    SELECT customer_segment, category, abc_class, customer_id, count(*) AS orders, sum(quantity) AS quantity, sum(revenue) AS revenue
    FROM per_order GROUP BY ALL
)
SELECT customer_segment, category, abc_class, count(*) AS customer_count, sum(orders) AS order_count,
    sum(quantity) AS quantity, sum(revenue) AS revenue
FROM per_buyer GROUP BY customer_segment, category, abc_class
"""


def segment_product_mix(delivered: DataFrame, history: DataFrame, performance: DataFrame) -> DataFrame:
    """What each customer segment buys, by product category and ABC class.

    Exposes ``history`` and ``performance`` as session views under their model
    names, for this and other SQL.  Lines are summed per order and product
    before the joins, so a product on every tenth line costs little.
    """
    history.createOrReplaceTempView("int_customer_order_history")
    performance.createOrReplaceTempView("int_product_performance")
    sums = F.sum("quantity").alias("quantity"), F.sum("total_price").alias("revenue")
    lines = delivered.groupBy("product_id", "order_id", "customer_id").agg(*sums)
    return delivered.sparkSession.sql(SEGMENT_PRODUCT_MIX, lines=lines)
