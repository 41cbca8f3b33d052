"""Headed CSV exports with declared column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layout of the shop's CSV exports.  NULL is an empty field without quotes, an empty text one with quotes;
# the null value is a code point that Unicode keeps out of texts, so that no quoted text reads as NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "\ufdd0",
    "emptyValue": "",
    "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

#: Rows per file.  Texts may hold line breaks, so a file is read by one task from its start to its end.
FILE_ROWS = 1_000_000


def load_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load headed CSV files with the declared schema; any malformed record fails the job.

    Timestamps are read as UTC wall-clock values, so the session time zone
    must be UTC.
    """
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write a DataFrame in the export layout that ``load_csv`` reads, at most ``file_rows`` rows to a file.

    Only text stands in quotes, which Spark's CSV writer can't do (it quotes
    all fields, NULL too, or only those that need it); so lines are built here.
    """
    line = F.concat_ws(",", *(F.coalesce(_field(field), F.lit("")) for field in df.schema))
    # Row numbers begin anew in the lower 33 bits for each partition, which begins a file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_rows == 0
    header = F.lit(",".join(df.columns) + "\n")
    df.select(F.concat(F.when(first, header).otherwise(""), line)).write.option("maxRecordsPerFile", file_rows).text(path)


def _field(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.concat(F.lit('"'), F.replace(column, F.lit('"'), F.lit('""')), F.lit('"'))
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(column, CSV_OPTIONS["timestampFormat"])
    return column.cast("string")
