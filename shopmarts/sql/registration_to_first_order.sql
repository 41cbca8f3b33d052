SELECT h.acquisition_cohort, CAST(count(*) AS BIGINT) AS buyers,
    avg(date_diff('day', c.customer_created_at, h.first_order_date)) AS avg_lag_days,
    CAST(min(date_diff('day', c.customer_created_at, h.first_order_date)) AS BIGINT) AS min_lag_days,
    CAST(max(date_diff('day', c.customer_created_at, h.first_order_date)) AS BIGINT) AS max_lag_days,
    CAST(count(*) FILTER (WHERE date_diff('day', c.customer_created_at, h.first_order_date) < 0) AS BIGINT) AS early_buyers
FROM int_customer_order_history h JOIN stg_customers c ON h.customer_id = c.customer_id
WHERE c.customer_created_at IS NOT NULL GROUP BY h.acquisition_cohort
