"""The lazy dependency graph of the marts for one landing state and one run.

``Marts`` exposes every model as a DataFrame property.  Nothing runs until
an action: Catalyst sees the whole chain, prunes columns down to the
Parquet scans and pushes filters.  Builds that store tables can replace a
model by its stored copy (``override``) so later models read the stored
table instead of recomputing its lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators import cohorts, customers, orders, products, staging
from shopmarts.operators.calendar import dim_date
from shopmarts.operators.quality import data_quality_dashboard
from shopmarts.settings import Settings
from shopmarts.sources.landing import Landing


class Marts:
    def __init__(self, spark: SparkSession, landing: Landing, settings: Settings = Settings(), **override: DataFrame):
        self.spark = spark
        self.landing = landing
        self.settings = settings
        for name, df in override.items():
            self.__dict__[name] = df

    def use(self, **stored: DataFrame) -> None:
        """Make later models read these stored tables."""
        for name, df in stored.items():
            self.__dict__[name] = df

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.landing.customers, self.settings)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.landing.orders, self.settings)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.landing.lines)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.landing.products)

    # customers
    @cached_property
    def int_customer_order_history(self) -> DataFrame:
        return customers.int_customer_order_history(self.stg_orders, self.stg_customers, self.settings)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.stg_customers, self.int_customer_order_history, self.settings)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return customers.customer_segments(self.dim_customers, self.settings)

    # products
    @cached_property
    def delivered_lines(self) -> DataFrame:
        return products.delivered_lines(self.stg_order_items, self.stg_orders)

    @cached_property
    def sold_lines(self) -> DataFrame:
        return products.sold_lines(self.delivered_lines, self.stg_products, ("cost", "category", "price_tier"))

    @cached_property
    def int_product_performance(self) -> DataFrame:
        return products.int_product_performance(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.stg_products, self.int_product_performance, self.settings)

    @cached_property
    def product_performance(self) -> DataFrame:
        return products.product_performance(self.dim_products, self.settings)

    # orders
    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.fct_orders(self.stg_orders, self.stg_order_items, self.stg_products, self.dim_customers)

    @cached_property
    def daily_sales_summary(self) -> DataFrame:
        return orders.daily_sales_summary(self.fct_orders, self.settings)

    # cohorts and calendar
    @cached_property
    def cohort_analysis(self) -> DataFrame:
        return cohorts.cohort_analysis(self.stg_orders, self.stg_customers, self.settings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark)

    # monitoring
    @cached_property
    def data_quality_dashboard(self) -> DataFrame:
        return data_quality_dashboard(self.fct_orders, self.dim_customers, self.daily_sales_summary, self.settings)
