SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count, sum(lifetime_revenue) AS total_revenue,
    avg(lifetime_revenue) AS avg_revenue_per_customer, avg(lifetime_orders) AS avg_orders_per_customer,
    avg(avg_order_value) AS avg_order_value, avg(estimated_clv) AS avg_estimated_clv,
    min(lifetime_revenue) AS min_revenue, max(lifetime_revenue) AS max_revenue,
    CAST(count(*) FILTER (WHERE days_since_registration <= 30) AS BIGINT) AS new_customers_30d,
    CAST(count(*) FILTER (WHERE days_since_registration <= 90) AS BIGINT) AS new_customers_90d,
    TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
FROM dim_customers WHERE customer_segment <> 'No Orders' GROUP BY customer_segment
