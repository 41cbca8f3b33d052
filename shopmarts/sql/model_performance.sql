SELECT model_name, materialization, status, execution_time_seconds, rows_affected, bytes_processed, slot_time_ms, created_at
FROM (SELECT DISTINCT * FROM job_runs)
WHERE job_type = 'QUERY' AND statement_type = 'SELECT' AND creation_time >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
    AND contains(job_id, 'mart_')
ORDER BY creation_time DESC
