-- over: silver_sales
-- The hundred customers with the highest revenue, with their current name.
WITH per_customer AS (
    SELECT customer_id, any_value(customer_name) AS customer_name,
           COALESCE(SUM(CAST(quantity * price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
    FROM silver_sales
    GROUP BY customer_id
)
SELECT rank::INT AS rank, customer_id, customer_name, total_sales
FROM (SELECT *, row_number() OVER (ORDER BY total_sales DESC, customer_id) AS rank
      FROM per_customer)
WHERE rank <= 100
