SELECT category, abc_class, CAST(count(*) AS BIGINT) AS product_count, sum(total_revenue) AS category_revenue,
    CAST(sum(total_quantity_sold) AS BIGINT) AS category_quantity, sum(total_profit) AS category_profit,
    avg(margin_percentage) AS avg_margin_percentage, avg(daily_velocity) AS avg_daily_velocity,
    CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS active_products,
    list({'product_name': product_name, 'total_revenue': total_revenue, 'revenue_rank': revenue_rank}
         ORDER BY revenue_rank, product_id)[1:3] AS top_products,
    TIMESTAMP '2025-01-01 00:00:00' AS last_updated_at
FROM dim_products GROUP BY category, abc_class
