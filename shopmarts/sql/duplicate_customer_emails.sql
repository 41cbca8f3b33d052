SELECT email, CAST(count(*) AS BIGINT) AS customer_count, list(customer_id ORDER BY customer_id) AS customer_ids
FROM (SELECT DISTINCT lower(trim(email, (SELECT chars FROM ws))) AS email, customer_id FROM customer_accounts WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2
