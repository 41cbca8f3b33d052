SELECT o.customer_id, o.order_id, o.order_date, o.total_amount, o.order_month_year, c.acquisition_cohort,
    CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS BIGINT) AS order_number
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
