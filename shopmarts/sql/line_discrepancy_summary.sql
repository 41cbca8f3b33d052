SELECT product_id, CAST(count(*) FILTER (WHERE price_discrepancy_flag) AS BIGINT) AS flagged_lines,
    CAST(count(*) AS BIGINT) AS total_lines,
    sum(CASE WHEN price_discrepancy_flag THEN total_price - calculated_total_price END) AS net_difference
FROM stg_order_items GROUP BY product_id HAVING count(*) FILTER (WHERE price_discrepancy_flag) > 0
