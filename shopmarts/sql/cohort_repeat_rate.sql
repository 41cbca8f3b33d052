SELECT c.acquisition_cohort, CAST(count(*) AS BIGINT) AS cohort_size,
    CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
    CASE WHEN count(*) FILTER (WHERE n >= 1) > 0
         THEN round(count(*) FILTER (WHERE n >= 2) / count(*) FILTER (WHERE n >= 1) * 100, 2) END AS repeat_rate
FROM stg_customers c LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM stg_orders WHERE order_status = 'delivered' GROUP BY customer_id
) o ON c.customer_id = o.customer_id
WHERE c.acquisition_cohort IS NOT NULL GROUP BY c.acquisition_cohort
