SELECT category, price_tier, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
    sum(total_price) AS revenue, sum(quantity * cost) AS cost, sum(total_price) - sum(quantity * cost) AS profit
FROM sold_lines GROUP BY category, price_tier
