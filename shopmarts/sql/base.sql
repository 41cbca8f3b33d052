ws AS (SELECT array_to_string(list_transform([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288], lambda c: chr(c)), '') AS chars),
stg_customers AS (
    SELECT customer_id,
        lower(trim(email, (SELECT chars FROM ws))) AS email,
        trim(first_name, (SELECT chars FROM ws)) AS first_name,
        trim(last_name, (SELECT chars FROM ws)) AS last_name,
        trim(first_name, (SELECT chars FROM ws)) || ' ' || trim(last_name, (SELECT chars FROM ws)) AS full_name,
        phone,
        upper(trim(city, (SELECT chars FROM ws))) AS city,
        upper(trim(state, (SELECT chars FROM ws))) AS state,
        upper(trim(country, (SELECT chars FROM ws))) AS country,
        CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS customer_created_at,
        CAST(date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01') AS BIGINT) AS days_since_registration,
        CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS acquisition_cohort
    FROM (SELECT DISTINCT * FROM customer_accounts)
),
latest_orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
stg_orders AS (
    SELECT order_id, customer_id,
        coalesce(order_date, DATE '2025-01-01') AS order_date,
        lower(trim(order_status, (SELECT chars FROM ws))) AS order_status,
        total_amount,
        coalesce(shipping_cost, 0.0) AS shipping_cost,
        coalesce(tax_amount, 0.0) AS tax_amount,
        total_amount - coalesce(shipping_cost, 0.0) - coalesce(tax_amount, 0.0) AS product_amount,
        CAST(year(order_date) AS BIGINT) AS order_year,
        CAST(month(order_date) AS BIGINT) AS order_month,
        CAST(quarter(order_date) AS BIGINT) AS order_quarter,
        CAST(date_trunc('month', order_date) AS DATE) AS order_month_year
    FROM latest_orders
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, total_price,
        CAST(quantity * unit_price AS DOUBLE) AS calculated_total_price,
        coalesce(abs(total_price - quantity * unit_price) > 0.01, false) AS price_discrepancy_flag
    FROM (SELECT DISTINCT * FROM order_lines)
),
stg_products AS (
    SELECT product_id,
        trim(product_name, (SELECT chars FROM ws)) AS product_name,
        trim(category, (SELECT chars FROM ws)) AS category,
        trim(brand, (SELECT chars FROM ws)) AS brand,
        price, cost,
        price - cost AS margin_amount,
        CASE WHEN price > 0 THEN round((price - cost) / price * 100, 2) ELSE 0.0 END AS margin_percentage,
        CASE WHEN price < 50 THEN 'Low' WHEN price BETWEEN 50 AND 200 THEN 'Medium'
             WHEN price > 200 AND price <= 500 THEN 'High' ELSE 'Premium' END AS price_tier
    FROM products
),
history_metrics AS (
    SELECT o.customer_id, max(c.acquisition_cohort) AS acquisition_cohort,
        CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
        sum(o.total_amount) AS total_revenue, avg(o.total_amount) AS avg_order_value,
        min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
    FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.customer_id
),
history_scored AS (
    SELECT *,
        CAST(date_diff('day', last_order_date, DATE '2025-01-01') AS BIGINT) AS days_since_last_order,
        CAST(CASE WHEN date_diff('day', last_order_date, DATE '2025-01-01') <= 30 THEN 5
             WHEN date_diff('day', last_order_date, DATE '2025-01-01') <= 60 THEN 4
             WHEN date_diff('day', last_order_date, DATE '2025-01-01') <= 90 THEN 3
             WHEN date_diff('day', last_order_date, DATE '2025-01-01') <= 180 THEN 2 ELSE 1 END AS BIGINT) AS recency_score,
        CAST(CASE WHEN total_orders >= 10 THEN 5 WHEN total_orders >= 5 THEN 4 WHEN total_orders >= 3 THEN 3
             WHEN total_orders >= 2 THEN 2 ELSE 1 END AS BIGINT) AS frequency_score,
        CAST(CASE WHEN total_revenue >= 1000 THEN 5 WHEN total_revenue >= 500 THEN 4 WHEN total_revenue >= 200 THEN 3
             WHEN total_revenue >= 100 THEN 2 ELSE 1 END AS BIGINT) AS monetary_score,
        CASE WHEN date_diff('day', first_order_date, last_order_date) > 0
             THEN round(total_revenue / date_diff('day', first_order_date, last_order_date) * 365, 2)
             ELSE total_revenue END AS estimated_clv
    FROM history_metrics
),
int_customer_order_history AS (
    SELECT customer_id, acquisition_cohort, total_orders, total_revenue, avg_order_value, first_order_date,
        last_order_date, days_since_last_order, recency_score, frequency_score, monetary_score, estimated_clv,
        CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
             WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Loyal Customers'
             WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
             WHEN recency_score >= 3 AND frequency_score >= 2 AND monetary_score <= 2 THEN 'Potential Loyalists'
             WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
             WHEN recency_score <= 2 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Cannot Lose Them'
             WHEN recency_score <= 3 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Hibernating'
             ELSE 'Others' END AS customer_segment
    FROM history_scored
),
dim_customers AS (
    SELECT c.customer_id, c.email, c.full_name, c.first_name, c.last_name, c.city, c.state, c.country,
        c.customer_created_at, c.acquisition_cohort, c.days_since_registration,
        CAST(coalesce(h.total_orders, 0) AS BIGINT) AS lifetime_orders,
        coalesce(h.total_revenue, 0.0) AS lifetime_revenue,
        coalesce(h.avg_order_value, 0.0) AS avg_order_value,
        coalesce(h.customer_segment, 'No Orders') AS customer_segment,
        coalesce(h.estimated_clv, 0.0) AS estimated_clv,
        TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
    FROM stg_customers c LEFT JOIN int_customer_order_history h ON c.customer_id = h.customer_id
),
order_lines_matched AS (
    SELECT i.order_id, count(*) AS total_items, sum(i.quantity) AS total_quantity,
        count(DISTINCT i.product_id) AS unique_products, sum(i.quantity * p.cost) AS total_cost,
        sum(i.total_price) AS line_revenue
    FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id
    GROUP BY i.order_id
),
fct_base AS (
    SELECT o.*, d.customer_segment, d.acquisition_cohort,
        CAST(m.total_items AS BIGINT) AS total_items, CAST(m.total_quantity AS BIGINT) AS total_quantity,
        CAST(m.unique_products AS BIGINT) AS unique_products, m.total_cost,
        m.line_revenue - m.total_cost AS total_profit
    FROM stg_orders o JOIN order_lines_matched m ON o.order_id = m.order_id
    LEFT JOIN dim_customers d ON o.customer_id = d.customer_id
),
fct_orders AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS BIGINT) AS customer_order_sequence
    FROM fct_base
),
sold_lines AS (
    SELECT i.*, o.order_date, o.customer_id, p.cost, p.category, p.price_tier
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    JOIN stg_products p ON i.product_id = p.product_id
    WHERE o.order_status = 'delivered'
),
product_sales AS (
    SELECT product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
        CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(total_price) AS total_revenue,
        avg(unit_price) AS avg_selling_price, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
        sum(quantity * cost) AS total_cost, sum(total_price) - sum(quantity * cost) AS total_profit,
        min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
        CAST(date_diff('day', min(order_date), max(order_date)) AS BIGINT) AS days_selling
    FROM sold_lines GROUP BY product_id
),
product_ranked AS (
    SELECT s.*,
        CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS BIGINT) AS revenue_rank,
        CAST(row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product_id) AS BIGINT) AS quantity_rank,
        CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, product_id) AS BIGINT) AS profit_rank,
        CASE WHEN count(*) OVER () > 1
             THEN (rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) - 1) / (count(*) OVER () - 1)
             ELSE 0.0 END AS revenue_percentile,
        CASE WHEN days_selling > 0 THEN total_quantity_sold / days_selling ELSE 0.0 END AS daily_velocity
    FROM product_sales s
),
int_product_performance AS (
    SELECT r.product_id, p.product_name, p.category, p.brand, p.price_tier, r.total_orders, r.total_quantity_sold,
        r.total_revenue, r.avg_selling_price, r.unique_customers, r.total_cost, r.total_profit, r.first_sale_date,
        r.last_sale_date, r.days_selling, r.revenue_rank, r.quantity_rank, r.profit_rank,
        CAST(r.revenue_percentile AS DOUBLE) AS revenue_percentile, CAST(r.daily_velocity AS DOUBLE) AS daily_velocity,
        CASE WHEN r.revenue_percentile >= 0.8 THEN 'A' WHEN r.revenue_percentile >= 0.6 THEN 'B' ELSE 'C' END AS abc_class
    FROM product_ranked r JOIN stg_products p ON r.product_id = p.product_id
),
dim_products AS (
    SELECT p.product_id, p.product_name, p.category, p.brand, p.price, p.cost, p.margin_amount, p.margin_percentage,
        p.price_tier,
        CAST(coalesce(f.total_orders, 0) AS BIGINT) AS total_orders,
        CAST(coalesce(f.total_quantity_sold, 0) AS BIGINT) AS total_quantity_sold,
        coalesce(f.total_revenue, 0.0) AS total_revenue, coalesce(f.total_profit, 0.0) AS total_profit,
        coalesce(f.abc_class, 'No Sales') AS abc_class, CAST(coalesce(f.revenue_rank, 999) AS BIGINT) AS revenue_rank,
        coalesce(f.daily_velocity, 0.0) AS daily_velocity, TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
    FROM stg_products p LEFT JOIN int_product_performance f ON p.product_id = f.product_id
),
daily_metrics AS (
    SELECT order_date AS date, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
        sum(total_amount) AS total_revenue, sum(product_amount) AS product_revenue,
        sum(shipping_cost) AS shipping_revenue, sum(tax_amount) AS tax_revenue, avg(total_amount) AS avg_order_value,
        CAST(count(DISTINCT CASE WHEN customer_order_sequence = 1 THEN customer_id END) AS BIGINT) AS new_customers,
        CAST(count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_id END) AS BIGINT) AS returning_customers,
        CAST(sum(total_items) AS BIGINT) AS total_items_sold, CAST(sum(total_quantity) AS BIGINT) AS total_quantity_sold,
        sum(total_profit) AS total_profit,
        CASE WHEN sum(total_amount) > 0 THEN round(sum(total_profit) / sum(total_amount) * 100, 2) ELSE 0.0 END AS profit_margin_percentage
    FROM fct_orders WHERE order_status = 'delivered' GROUP BY order_date
),
daily_sales_summary AS (
    SELECT *,
        avg(total_revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_avg,
        avg(total_orders) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7day_avg,
        lag(total_revenue, 1) OVER (ORDER BY date) AS prev_day_revenue,
        lag(total_revenue, 7) OVER (ORDER BY date) AS prev_week_revenue,
        TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
    FROM daily_metrics
),
