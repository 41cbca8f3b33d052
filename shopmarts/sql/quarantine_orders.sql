SELECT * FROM (
    SELECT o.*,
        CASE WHEN o.customer_id IS NULL THEN 'null_customer'
             WHEN o.customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
             WHEN o.order_date IS NULL THEN 'null_order_date'
             WHEN lower(trim(o.order_status, (SELECT chars FROM ws))) IS NULL
                  OR lower(trim(o.order_status, (SELECT chars FROM ws))) NOT IN ('delivered', 'shipped', 'cancelled', 'pending', 'returned', 'processing') THEN 'bad_status'
             WHEN o.total_amount IS NULL OR o.total_amount < 0 THEN 'bad_amount' END AS reason
    FROM (SELECT DISTINCT * FROM shop_orders) o
) WHERE reason IS NOT NULL
