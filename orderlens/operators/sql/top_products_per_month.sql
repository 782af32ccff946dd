-- over: silver_sales
-- The ten best-selling products by units in each calendar month.
WITH monthly AS (
    SELECT year(order_date) AS order_year, month(order_date) AS order_month, product_id,
           COALESCE(SUM(quantity), 0)::BIGINT AS quantity
    FROM silver_sales
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT order_year::INT AS order_year, order_month::INT AS order_month, rank::INT AS rank,
       product_id, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY order_year, order_month
                                   ORDER BY quantity DESC, product_id) AS rank
      FROM monthly)
WHERE rank <= 10
