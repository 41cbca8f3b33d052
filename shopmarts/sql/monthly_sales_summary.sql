SELECT order_month_year, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, sum(total_amount) AS total_revenue,
    sum(total_profit) AS total_profit, avg(total_amount) AS avg_order_value,
    CAST(count(DISTINCT CASE WHEN customer_order_sequence = 1 THEN customer_id END) AS BIGINT) AS new_customers
FROM fct_orders WHERE order_status = 'delivered' GROUP BY order_month_year
