-- Order lines delivered more than once: equal in the six order columns (GROUP BY matches
-- null with null and NaN with NaN), with the number of copies and of distinct source files.
SELECT order_id, customer_id, product_id, quantity, price, order_date,
       count(*) AS n_copies,
       count(DISTINCT source_file) AS n_files
FROM order_lines
GROUP BY order_id, customer_id, product_id, quantity, price, order_date
HAVING count(*) >= 2
