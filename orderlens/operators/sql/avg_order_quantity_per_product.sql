-- over: silver_sales
-- Mean units per order line of each product.
SELECT product_id, AVG(quantity) AS quantity
FROM silver_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
