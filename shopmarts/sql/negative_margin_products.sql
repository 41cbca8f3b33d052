SELECT p.product_id, p.product_name, p.category, p.price, p.cost, p.margin_amount,
    CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold, coalesce(u.units, 0) * p.margin_amount AS lost_profit
FROM stg_products p LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM sold_lines GROUP BY product_id) u
    ON p.product_id = u.product_id
WHERE p.margin_amount < 0
