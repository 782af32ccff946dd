-- over: silver_sales
-- Units and revenue per month, quarter, year and overall, one level per row group.
WITH dated AS (
    SELECT year(order_date)::INT AS y, quarter(order_date)::INT AS q, month(order_date)::INT AS m,
           quantity, CAST(quantity * price AS DECIMAL(38, 10)) AS amount
    FROM silver_sales
    WHERE order_date IS NOT NULL
)
SELECT CASE GROUPING(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
                              WHEN 3 THEN 'year' ELSE 'all' END AS level,
       y AS order_year, q AS order_quarter, m AS order_month,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(amount)::DOUBLE, 0.0) AS total_sales
FROM dated
GROUP BY ROLLUP (y, q, m)
