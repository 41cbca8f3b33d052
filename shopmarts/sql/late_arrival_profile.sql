SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CASE WHEN lag < 0 THEN 'early' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM (SELECT DISTINCT order_id, order_date, ingested_at,
        date_diff('day', order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS lag
      FROM shop_orders WHERE order_date IS NOT NULL)
GROUP BY ALL
