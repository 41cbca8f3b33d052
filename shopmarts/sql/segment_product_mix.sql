SELECT customer_segment, p.category, abc_class, count(DISTINCT l.customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
    CAST(sum(l.quantity) AS BIGINT) AS quantity, sum(l.total_price) AS revenue
FROM sold_lines l JOIN int_customer_order_history h ON h.customer_id = l.customer_id
    JOIN int_product_performance p ON p.product_id = l.product_id
GROUP BY customer_segment, p.category, abc_class
