-- over: silver_sales
-- Units (not revenue) per customer.
SELECT customer_id, COALESCE(SUM(quantity), 0)::BIGINT AS quantity
FROM silver_sales
GROUP BY customer_id
