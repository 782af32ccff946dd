-- over: silver_sales
-- Lines, units and revenue per Monday-to-Sunday week of the order day.
SELECT CAST(order_date - (isodow(order_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       COUNT(*) AS n_lines, COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
FROM silver_sales
WHERE order_date IS NOT NULL
GROUP BY 1
