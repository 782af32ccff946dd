-- over: silver_sales
-- Distinct order days per customer and the day gaps between consecutive ones.
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM silver_sales WHERE order_date IS NOT NULL
),
gaps AS (
    SELECT customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM days
)
SELECT customer_id, COUNT(*) AS n_order_days, AVG(gap)::DOUBLE AS avg_gap_days,
       MAX(gap)::INT AS max_gap_days
FROM gaps
GROUP BY customer_id
