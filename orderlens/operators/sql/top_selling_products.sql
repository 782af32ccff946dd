-- over: silver_sales
-- Units per product.
SELECT product_id, COALESCE(SUM(quantity), 0)::BIGINT AS quantity
FROM silver_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
