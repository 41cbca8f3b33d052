"""Landing-area reader.

Each landing table is one Parquet dataset named after the table inside a
source folder.  Readers select only the declared columns so later
projections prune down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.schemas import LANDING_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read a Parquet source with its declared schema (no footer sampling to
    infer one) and keep the declared columns in declared order."""
    return spark.read.schema(schema).parquet(location).select(*[f.name for f in schema.fields])


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return scan_source(spark, table_path(source_dir, name), LANDING_SCHEMAS[name])


class Landing:
    """The raw landing tables of the shop, read lazily on first use.

    ``arrived_before`` gives the landing state as it was at an instant:
    order and line rows ingested before it, customers and products in full.
    """

    def __init__(self, spark: SparkSession, source_dir: str, arrived_before=None):
        self.spark = spark
        self.source_dir = source_dir
        self.cutoff = arrived_before
        self._cache: dict[str, DataFrame] = {}

    @staticmethod
    def read(spark: SparkSession, source_dir: str) -> "Landing":
        return Landing(spark, source_dir)

    def _table(self, name: str, cut: bool = False) -> DataFrame:
        if name not in self._cache:
            df = read_landing(self.spark, self.source_dir, name)
            if cut and self.cutoff is not None:
                df = df.where(F.col("ingested_at") < F.lit(self.cutoff))
            self._cache[name] = df
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._table("customer_accounts")

    @property
    def orders(self) -> DataFrame:
        return self._table("shop_orders", cut=True)

    @property
    def lines(self) -> DataFrame:
        return self._table("order_lines", cut=True)

    @property
    def products(self) -> DataFrame:
        return self._table("products")

    @property
    def jobs(self) -> DataFrame:
        return self._table("job_runs")

    def arrived_before(self, instant) -> "Landing":
        return Landing(self.spark, self.source_dir, instant)
