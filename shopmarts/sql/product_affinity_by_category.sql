SELECT a.category, b.category AS other_category, count(DISTINCT a.order_id) AS order_count,
    row_number() OVER (PARTITION BY a.category ORDER BY count(DISTINCT a.order_id) DESC, b.category) AS affinity_rank
FROM (SELECT DISTINCT order_id, category FROM sold_lines) a JOIN (SELECT DISTINCT order_id, category FROM sold_lines) b
    ON a.order_id = b.order_id AND a.category != b.category
GROUP BY a.category, b.category
