"""The job-cost stream looks each row up in its state once."""

from __future__ import annotations

import datetime as dt

from shopmarts.sources.schemas import LANDING_SCHEMAS
from shopmarts.sources.tables import StoredTable
from shopmarts.streaming import jobs


def test_each_job_is_looked_up_once(spark, tmp_path):
    schema = LANDING_SCHEMAS["job_runs"]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for number in range(20):
        at = start + dt.timedelta(minutes=number)
        values = {"job_id": f"job{number}", "job_type": "QUERY", "model_name": "m", "status": "done", "slot_time_ms": 1, "creation_time": at, "created_at": at}
        rows.append(tuple(values.get(f.name) for f in schema.fields))
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/feed")
    opened, closed = StoredTable(spark, f"{tmp_path}/open"), StoredTable(spark, f"{tmp_path}/closed")
    query = jobs.hourly_job_cost_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"), opened, closed, f"{tmp_path}/checkpoint")
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 20
    assert [r.jobs for r in jobs.flush(opened, closed).collect()] == [20]
