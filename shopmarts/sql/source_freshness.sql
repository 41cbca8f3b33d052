SELECT table_name, CAST(row_count AS BIGINT) AS row_count, newest_at,
    CAST(date_diff('day', CAST(newest_at AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01') AS BIGINT) AS age_days
FROM (
    SELECT 'customer_accounts' AS table_name, count(*) AS row_count, max(created_at) AS newest_at FROM customer_accounts
    UNION ALL SELECT 'shop_orders', count(*), max(ingested_at) FROM shop_orders
    UNION ALL SELECT 'order_lines', count(*), max(ingested_at) FROM order_lines
    UNION ALL SELECT 'job_runs', count(*), max(creation_time) FROM job_runs
)
