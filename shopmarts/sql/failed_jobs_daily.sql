SELECT CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS run_date, model_name, CAST(count(*) AS BIGINT) AS jobs,
    CAST(count(*) FILTER (WHERE status IN ('error', 'cancelled')) AS BIGINT) AS failures,
    count(*) FILTER (WHERE status IN ('error', 'cancelled')) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM job_runs) GROUP BY ALL
HAVING count(*) FILTER (WHERE status IN ('error', 'cancelled')) > 0
