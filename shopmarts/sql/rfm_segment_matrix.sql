SELECT recency_score, frequency_score, monetary_score, any_value(customer_segment) AS customer_segment,
    CAST(count(*) AS BIGINT) AS customer_count, sum(total_revenue) AS total_revenue,
    avg(days_since_last_order) AS avg_days_since_last_order
FROM int_customer_order_history GROUP BY ALL
