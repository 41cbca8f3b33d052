SELECT model_name, CAST(count(*) AS BIGINT) AS job_count, CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_count,
    sum(execution_time_seconds) AS total_execution_seconds, CAST(sum(bytes_processed) AS BIGINT) AS total_bytes_processed,
    CAST(sum(slot_time_ms) AS BIGINT) AS total_slot_ms, avg(execution_time_seconds) AS avg_execution_seconds,
    max(execution_time_seconds) AS max_execution_seconds
FROM (SELECT DISTINCT * FROM job_runs)
WHERE model_name IS NOT NULL AND creation_time >= TIMESTAMPTZ '2024-12-25 00:00:00+00' AND creation_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY model_name
