SELECT *,
    sum(cohort_revenue) OVER (PARTITION BY acquisition_cohort ORDER BY period_number ASC NULLS FIRST) AS cumulative_revenue,
    CAST(sum(active_customers) OVER (PARTITION BY acquisition_cohort ORDER BY period_number ASC NULLS FIRST) AS BIGINT) AS cumulative_customers,
    round(sum(cohort_revenue) OVER (PARTITION BY acquisition_cohort ORDER BY period_number ASC NULLS FIRST) / cohort_size, 2) AS avg_clv_to_date,
    TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
FROM (
    SELECT a.acquisition_cohort,
        CAST((year(a.order_month_year) - year(a.acquisition_cohort)) * 12 + month(a.order_month_year) - month(a.acquisition_cohort) AS BIGINT) AS period_number,
        a.order_month_year, s.cohort_size, a.active_customers, a.cohort_revenue, a.cohort_orders, a.avg_order_value,
        round(a.active_customers / s.cohort_size * 100, 2) AS retention_rate
    FROM (
        SELECT c.acquisition_cohort, o.order_month_year, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS active_customers,
            sum(o.total_amount) AS cohort_revenue, CAST(count(DISTINCT o.order_id) AS BIGINT) AS cohort_orders,
            avg(o.total_amount) AS avg_order_value
        FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND c.acquisition_cohort IS NOT NULL
        GROUP BY c.acquisition_cohort, o.order_month_year
    ) a JOIN (
        SELECT acquisition_cohort, CAST(count(DISTINCT customer_id) AS BIGINT) AS cohort_size
        FROM stg_customers WHERE acquisition_cohort IS NOT NULL GROUP BY acquisition_cohort
    ) s ON a.acquisition_cohort = s.acquisition_cohort
)
