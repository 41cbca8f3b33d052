SELECT model_name, job_id, creation_time, status, execution_time_seconds FROM (SELECT DISTINCT * FROM job_runs)
WHERE model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY creation_time DESC, job_id DESC) = 1
