-- over: silver_sales
-- Lines, units and revenue per ISO day of week (1 = Monday) of the order day.
SELECT isodow(order_date)::INT AS weekday, COUNT(*) AS n_lines,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
FROM silver_sales
WHERE order_date IS NOT NULL
GROUP BY 1
