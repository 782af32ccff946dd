-- over: silver_sales, bronze_weather
-- Lines, revenue and mean line amount per main weather group of the current reading.
SELECT w.weather_main, COUNT(*) AS n_lines,
       COALESCE(SUM(CAST(s.quantity * s.price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales,
       SUM(CAST(s.quantity * s.price AS DECIMAL(38, 10)))::DOUBLE
           / NULLIF(COUNT(s.quantity * s.price), 0) AS avg_sale
FROM silver_sales s
JOIN bronze_weather w ON s.customer_id = w.customer_id
WHERE w.weather_main IS NOT NULL
GROUP BY w.weather_main
