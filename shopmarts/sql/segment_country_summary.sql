SELECT customer_segment, country, CAST(count(*) AS BIGINT) AS customer_count, sum(lifetime_revenue) AS total_revenue,
    CAST(sum(lifetime_orders) AS BIGINT) AS total_orders, avg(estimated_clv) AS avg_estimated_clv
FROM dim_customers GROUP BY customer_segment, country
