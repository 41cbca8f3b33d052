SELECT table_name, check_type, check_name, failing_records, TIMESTAMP '2025-01-01 00:00:00' AS check_timestamp,
    CASE WHEN check_type = 'freshness' AND failing_records <= 1 THEN 'PASS'
         WHEN check_type <> 'freshness' AND failing_records = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    CASE WHEN (check_type = 'freshness' AND failing_records > 3) OR (check_type = 'completeness' AND failing_records > 100)
              OR (check_type = 'consistency' AND failing_records > 0) THEN 'HIGH'
         WHEN failing_records > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM (
    SELECT 'orders' AS table_name, 'completeness' AS check_type, 'order_amount_null' AS check_name,
        CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failing_records FROM fct_orders
    UNION ALL
    SELECT 'customers', 'uniqueness', 'duplicate_emails', CAST(count(*) - count(DISTINCT email) AS BIGINT) FROM dim_customers
    UNION ALL
    SELECT 'revenue', 'consistency', 'negative_revenue', CAST(count(*) FILTER (WHERE total_revenue < 0) AS BIGINT) FROM daily_sales_summary
    UNION ALL
    SELECT 'orders', 'freshness', 'data_freshness', CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS BIGINT) FROM fct_orders
)
