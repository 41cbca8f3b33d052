"""Tables and files that a job keeps between its stages, in the folder that all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shopmarts.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later stages neither compute it again nor depend on lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder URI for files that tasks write themselves."""
    folder = new_run_dir(spark, name)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return folder


def opened(uri: str, mode: str = "r"):
    """A file in a shared folder, on any file system that Arrow knows (local, HDFS or object stores)."""
    files, path = fs.FileSystem.from_uri(uri)
    return files.open_output_stream(path) if mode == "w" else files.open_input_file(path)
