SELECT DISTINCT order_item_id, order_id, product_id, total_price, ingested_at FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
