-- over: bronze_customers
-- Current customer records that no order line refers to.
SELECT id, name, address_city
FROM bronze_customers c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.customer_id = c.id)
