-- over: silver_sales
-- One profile row per buying customer.
SELECT customer_id, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT product_id) AS n_products,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM silver_sales
GROUP BY customer_id
