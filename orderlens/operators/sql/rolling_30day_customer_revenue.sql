-- over: silver_sales
-- Per customer and order day: lines and revenue of the 30 days ending on that day.
WITH daily AS (
    SELECT customer_id, order_date, COUNT(*) AS n,
           SUM(CAST(quantity * price AS DECIMAL(38, 10))) AS amount
    FROM silver_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, order_date
)
SELECT d.customer_id, d.order_date, SUM(w.n)::BIGINT AS lines_30d,
       COALESCE(SUM(w.amount)::DOUBLE, 0.0) AS revenue_30d
FROM daily d
JOIN daily w ON w.customer_id = d.customer_id
            AND w.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.customer_id, d.order_date
