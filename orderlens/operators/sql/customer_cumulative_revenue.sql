-- over: silver_sales
-- Revenue per customer and order day, and the running total over the customer's days.
WITH daily AS (
    SELECT customer_id, order_date,
           COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10))), 0) AS day_amount
    FROM silver_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, order_date
)
SELECT customer_id, order_date, day_amount::DOUBLE AS day_sales,
       SUM(day_amount) OVER (PARTITION BY customer_id ORDER BY order_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
           AS cumulative_sales
FROM daily
