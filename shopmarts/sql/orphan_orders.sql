SELECT order_id, customer_id, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
GROUP BY order_id, customer_id
