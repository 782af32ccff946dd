-- over: silver_sales
-- Units and revenue per calendar month of lines with a valid order day.
SELECT year(order_date) AS order_year, month(order_date) AS order_month,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
FROM silver_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
