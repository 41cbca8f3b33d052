SELECT order_date, category, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_price) AS revenue
FROM sold_lines GROUP BY order_date, category
