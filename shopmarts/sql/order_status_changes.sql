SELECT order_id, CAST(count(*) AS BIGINT) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    lower(trim(arg_min_null(order_status, ingested_at), (SELECT chars FROM ws))) AS first_status,
    lower(trim(arg_max_null(order_status, ingested_at), (SELECT chars FROM ws))) AS last_status,
    arg_min_null(order_date, ingested_at) IS DISTINCT FROM arg_max_null(order_date, ingested_at) AS date_changed
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) >= 2
