SELECT s.customer_segment, CAST(0 AS BIGINT) AS customer_count
FROM (VALUES ('Champions'), ('Loyal Customers'), ('New Customers')) AS s(customer_segment)
WHERE s.customer_segment NOT IN (SELECT customer_segment FROM dim_customers)
