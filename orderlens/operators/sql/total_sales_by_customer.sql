-- over: silver_sales
-- Revenue (quantity x price, summed exactly) per customer; 0.0 when no line has an amount.
SELECT customer_id,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
FROM silver_sales
GROUP BY customer_id
