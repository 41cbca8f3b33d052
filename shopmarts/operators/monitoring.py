"""Job-log monitoring: recent model builds, weekly cost, failures and latest runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.staging import distinct_by_key
from shopmarts.settings import Settings

MODEL_PERFORMANCE_COLUMNS = (
    "model_name",
    "materialization",
    "status",
    "execution_time_seconds",
    "rows_affected",
    "bytes_processed",
    "slot_time_ms",
    "created_at",
)


def model_performance(jobs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Model-build SELECT queries of the last ``job_window_hours`` before ``run_ts``, newest first.

    The marker match is case-sensitive and may sit anywhere in the job id.
    The result is ordered, so it ends in a global sort; its size is one
    day of jobs.
    """
    since = settings.run_ts - dt.timedelta(hours=settings.job_window_hours)
    recent = distinct_by_key(
        jobs.where(
            (F.col("job_type") == "QUERY")
            & (F.col("statement_type") == "SELECT")
            & (F.col("creation_time") >= F.lit(since))
            & F.col("job_id").contains(settings.job_marker)
        ),
        "job_id",
    )
    return recent.orderBy(F.col("creation_time").desc(), F.col("job_id")).select(*MODEL_PERFORMANCE_COLUMNS)


def job_cost_by_model(jobs: DataFrame, settings: Settings = Settings(), days: int = 7) -> DataFrame:
    """Runs, errors, run time, bytes and slot time per model over the week before ``run_ts``."""
    since = settings.run_ts - dt.timedelta(days=days)
    window = distinct_by_key(
        jobs.where(
            F.col("model_name").isNotNull()
            & (F.col("creation_time") >= F.lit(since))
            & (F.col("creation_time") < F.lit(settings.run_ts))
        ),
        "job_id",
    )
    return window.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.sum("execution_time_seconds").alias("total_execution_seconds"),
        F.sum("bytes_processed").alias("total_bytes_processed"),
        F.sum("slot_time_ms").alias("total_slot_ms"),
        F.avg("execution_time_seconds").alias("avg_execution_seconds"),
        F.max("execution_time_seconds").alias("max_execution_seconds"),
    )


def failed_jobs_daily(jobs: DataFrame) -> DataFrame:
    """Per day and model (NULL model included), jobs, failures and failure rate,
    for groups with at least one error or cancellation."""
    failed = F.col("status").isin("error", "cancelled")
    per_day = (
        distinct_by_key(jobs, "job_id")
        .groupBy(F.to_date("creation_time").alias("run_date"), "model_name")
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_if(failed).alias("failures"))
    )
    return per_day.where(F.col("failures") > 0).withColumn("failure_rate", F.col("failures") / F.col("jobs"))


def latest_model_runs(jobs: DataFrame) -> DataFrame:
    """The latest job of each model (ties to the larger job id)."""
    latest = (
        jobs.where(F.col("model_name").isNotNull())
        .groupBy("model_name")
        .agg(F.max_by(F.struct("job_id", "creation_time", "status", "execution_time_seconds"), F.struct("creation_time", "job_id")).alias("_j"))
    )
    return latest.select("model_name", "_j.job_id", "_j.creation_time", "_j.status", "_j.execution_time_seconds")
