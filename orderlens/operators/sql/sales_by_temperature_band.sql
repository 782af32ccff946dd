-- over: silver_sales
-- Lines and revenue per 5-degree Celsius band of the current temperature (exact decimal bands).
SELECT (floor((CAST(main_temp AS DECIMAL(18, 6)) - 273.15) / 5) * 5)::INT AS band_c,
       COUNT(*) AS n_lines,
       COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales,
       SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE
           / NULLIF(COUNT(quantity * price), 0) AS avg_sale
FROM silver_sales
WHERE main_temp IS NOT NULL
GROUP BY 1
