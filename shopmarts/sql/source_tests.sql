SELECT test_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
    SELECT 'not_null_customer_accounts_customer_id' AS test_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM customer_accounts
    UNION ALL SELECT 'not_null_customer_accounts_email', count(*) FILTER (WHERE email IS NULL) FROM customer_accounts
    UNION ALL SELECT 'not_null_shop_orders_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'not_null_shop_orders_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'not_null_order_lines_order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
    UNION ALL SELECT 'not_null_products_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'unique_customer_accounts_customer_id', (SELECT count(*) FROM (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'unique_customer_accounts_email', (SELECT count(*) FROM (SELECT email FROM customer_accounts WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'unique_shop_orders_order_id', (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'unique_order_lines_order_item_id', (SELECT count(*) FROM (SELECT order_item_id FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'unique_products_product_id', (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'relationships_shop_orders_customer_id', count(*) FROM shop_orders
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'relationships_order_lines_order_id', count(*) FROM order_lines
        WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
)
