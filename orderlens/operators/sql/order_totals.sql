-- over: silver_sales
-- Lines, units, revenue and earliest order day per (order_id, customer_id).
SELECT order_id, customer_id, COUNT(*) AS n_lines,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales,
       MIN(order_date) AS order_date
FROM silver_sales
WHERE order_id IS NOT NULL
GROUP BY order_id, customer_id
