-- over: silver_sales
-- Mean line amount per weather description of the current reading (named total_sales).
SELECT weather_description,
       SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE
           / NULLIF(COUNT(quantity * price), 0) AS total_sales
FROM silver_sales
WHERE weather_description IS NOT NULL
GROUP BY weather_description
