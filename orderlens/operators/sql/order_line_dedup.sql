-- One row per distinct six-column order line, carrying its first arrival
-- (earliest loaded_at, then smallest source_file).
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, loaded_at
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, customer_id, product_id, quantity, price, order_date
               ORDER BY loaded_at, source_file) AS arrival
    FROM order_lines)
WHERE arrival = 1
