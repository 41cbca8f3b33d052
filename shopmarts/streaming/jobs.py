"""Hourly cost of model builds from the job-log feed, with late rows dropped
by an event-time watermark of one hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.sources.tables import StoredTable
from shopmarts.streaming.common import distinct_rows, epoch_id, run_to_end

LATENESS_US = 3600 * 1_000_000


def keep_on_time(batch: DataFrame, start_max) -> DataFrame:
    """Rows whose event time is at most one hour behind the largest event time
    among rows logged strictly earlier (this batch's earlier rows and all
    earlier batches, summarised by ``start_max``).

    The running maximum is computed per minute of log time and carried across
    minutes with a small per-minute table (bounded by the minutes a batch
    spans), so no single task sees the whole batch, and a nightly burst is
    spread over its minutes.
    """
    logged = F.col("created_at").cast("long")
    rows = batch.withColumns({"_log_us": F.unix_micros("created_at"), "_ev_us": F.unix_micros("creation_time"), "_log_min": F.floor(logged / 60)})
    per_minute = rows.groupBy("_log_min").agg(F.max("_ev_us").alias("_min_max"))
    earlier = Window.orderBy("_log_min").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_minute.select("_log_min", F.max("_min_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("_log_min").orderBy("_log_us").rangeBetween(Window.unboundedPreceding, -1)
    start = F.lit(start_max).cast("long")
    with_max = rows.withColumn("_prior", F.max("_ev_us").over(within)).join(F.broadcast(carried), "_log_min")
    prior = F.greatest(start, F.col("_carry"), F.col("_prior"))
    kept = with_max.where(prior.isNull() | (F.col("_ev_us") >= prior - LATENESS_US))
    return kept.drop("_log_us", "_ev_us", "_log_min", "_prior", "_carry")


def hourly_windows(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("model_name").isNotNull())
        .groupBy(F.date_trunc("hour", "creation_time").alias("window_start"), "model_name")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("slot_time_ms").alias("slot_ms"),
            F.count_if(F.col("status") == "error").alias("errors"),
        )
    )


def hourly_job_cost_stream(jobs_stream: DataFrame, open_windows: StoredTable, closed_windows: StoredTable, checkpoint: str):
    """Count kept model-build jobs in one-hour windows.

    Open windows are kept as partial counts; a window is emitted (appended to
    ``closed_windows``) once the watermark, the largest event time seen less
    one hour, passes its end.  No later kept row can fall into an emitted
    window.  The largest event time is committed with the open windows.
    """
    distinct = distinct_rows(jobs_stream, "job_id", "created_at")

    def handle(batch: DataFrame, epoch: int) -> None:
        run_id = epoch_id(epoch)
        start_max = open_windows.meta().get("max_event_us")
        # Read twice below; each reading would look the rows up in the stream's state again.
        rows = batch.persist()
        kept = keep_on_time(rows, start_max).persist()
        try:
            batch_max = kept.agg(F.max(F.unix_micros("creation_time"))).first()[0]
            new_max = max([m for m in (start_max, batch_max) if m is not None], default=None)
            counts = hourly_windows(kept)
            if open_windows.exists():
                prev = open_windows.read()
                counts = (
                    prev.unionByName(counts)
                    .groupBy("window_start", "model_name")
                    .agg(F.sum("jobs").alias("jobs"), F.sum("slot_ms").alias("slot_ms"), F.sum("errors").alias("errors"))
                )
            mark_us = None if new_max is None else new_max - LATENESS_US
            window_end_us = F.unix_micros("window_start") + 3600 * 1_000_000
            done = counts.where(F.lit(mark_us).isNotNull() & (window_end_us <= F.lit(mark_us)))
            still_open = counts.where(~(F.lit(mark_us).isNotNull() & (window_end_us <= F.lit(mark_us))))
            if not closed_windows.committed_by(run_id):
                closed_windows.append(done, run_id=run_id)
            if not open_windows.committed_by(run_id):
                open_windows.replace(still_open, run_id=run_id, meta={"max_event_us": new_max})
        finally:
            kept.unpersist()
            rows.unpersist()

    return run_to_end(distinct, handle, checkpoint)


def flush(open_windows: StoredTable, closed_windows: StoredTable) -> DataFrame:
    """All windows once the stream has ended: emitted ones plus those still open."""
    closed = closed_windows.read() if closed_windows.exists() else None
    opened = open_windows.read() if open_windows.exists() else None
    frames = [f for f in (closed, opened) if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("window_start", "model_name", F.col("jobs").cast("bigint"), F.col("slot_ms").cast("bigint"), F.col("errors").cast("bigint"))
