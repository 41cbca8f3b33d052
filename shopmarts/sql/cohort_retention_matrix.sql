SELECT acquisition_cohort, max(cohort_size) AS cohort_size,
    max(retention_rate) FILTER (WHERE period_number = 0) AS retention_m0,
    max(retention_rate) FILTER (WHERE period_number = 1) AS retention_m1,
    max(retention_rate) FILTER (WHERE period_number = 2) AS retention_m2,
    max(retention_rate) FILTER (WHERE period_number = 3) AS retention_m3,
    max(retention_rate) FILTER (WHERE period_number = 4) AS retention_m4,
    max(retention_rate) FILTER (WHERE period_number = 5) AS retention_m5,
    max(retention_rate) FILTER (WHERE period_number = 6) AS retention_m6,
    max(retention_rate) FILTER (WHERE period_number = 7) AS retention_m7,
    max(retention_rate) FILTER (WHERE period_number = 8) AS retention_m8,
    max(retention_rate) FILTER (WHERE period_number = 9) AS retention_m9,
    max(retention_rate) FILTER (WHERE period_number = 10) AS retention_m10,
    max(retention_rate) FILTER (WHERE period_number = 11) AS retention_m11,
    max(retention_rate) FILTER (WHERE period_number = 12) AS retention_m12
FROM (
    SELECT a.acquisition_cohort,
        CAST((year(a.order_month_year) - year(a.acquisition_cohort)) * 12 + month(a.order_month_year) - month(a.acquisition_cohort) AS BIGINT) AS period_number,
        s.cohort_size, round(a.active_customers / s.cohort_size * 100, 2) AS retention_rate
    FROM (
        SELECT c.acquisition_cohort, o.order_month_year, count(DISTINCT o.customer_id) AS active_customers
        FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND c.acquisition_cohort IS NOT NULL
        GROUP BY c.acquisition_cohort, o.order_month_year
    ) a JOIN (
        SELECT acquisition_cohort, CAST(count(DISTINCT customer_id) AS BIGINT) AS cohort_size
        FROM stg_customers WHERE acquisition_cohort IS NOT NULL GROUP BY acquisition_cohort
    ) s ON a.acquisition_cohort = s.acquisition_cohort
)
GROUP BY acquisition_cohort
