-- over: bronze_customers
-- Order lines whose customer is null or has no current record, per customer id.
SELECT o.customer_id, COUNT(*) AS n_lines, COALESCE(SUM(o.quantity), 0)::BIGINT AS total_quantity
FROM order_lines o
WHERE o.customer_id IS NULL
   OR o.customer_id NOT IN (SELECT id FROM bronze_customers)
GROUP BY o.customer_id
