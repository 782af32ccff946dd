-- over: silver_sales
-- Units per product and year, one column per calendar quarter.
SELECT product_id, year(order_date)::INT AS order_year,
       COALESCE(SUM(quantity) FILTER (WHERE quarter(order_date) = 1), 0)::BIGINT AS q1,
       COALESCE(SUM(quantity) FILTER (WHERE quarter(order_date) = 2), 0)::BIGINT AS q2,
       COALESCE(SUM(quantity) FILTER (WHERE quarter(order_date) = 3), 0)::BIGINT AS q3,
       COALESCE(SUM(quantity) FILTER (WHERE quarter(order_date) = 4), 0)::BIGINT AS q4
FROM silver_sales
WHERE product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
