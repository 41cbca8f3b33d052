SELECT order_status, CAST(count(*) AS BIGINT) AS order_count FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'cancelled', 'pending', 'returned', 'processing')
GROUP BY order_status
