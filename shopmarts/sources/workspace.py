"""Where jobs store their tables.

Stored tables live in a folder that all executors share: that of
``spark.checkpoint.dir``, or else Spark's warehouse.  Each run takes a fresh
sub-folder, so runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; its warehouse folder if there is none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def prepare_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder where the session names no other."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/shopmarts/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither compute it again nor depend on lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
