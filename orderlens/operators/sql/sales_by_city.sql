-- over: silver_sales, bronze_customers
-- Customers, units and revenue per current customer city (exact text).
SELECT c.address_city, COUNT(DISTINCT s.customer_id) AS n_customers,
       COALESCE(SUM(s.quantity), 0)::BIGINT AS quantity,
       COALESCE(SUM(CAST(s.quantity * s.price AS DECIMAL(38, 10)))::DOUBLE, 0.0) AS total_sales
FROM silver_sales s
JOIN bronze_customers c ON s.customer_id = c.id
WHERE c.address_city IS NOT NULL
GROUP BY c.address_city
