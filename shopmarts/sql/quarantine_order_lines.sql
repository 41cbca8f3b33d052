SELECT * FROM (
    SELECT l.*,
        CASE WHEN l.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
             WHEN l.product_id IS NULL THEN 'null_product'
             WHEN l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
             WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity'
             WHEN l.total_price IS NULL THEN 'null_total' END AS reason
    FROM (SELECT DISTINCT * FROM order_lines) l
) WHERE reason IS NOT NULL
