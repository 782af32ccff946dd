-- Order numbers used by two or more customers, with the customers ascending and all lines counted.
SELECT order_id,
       count(DISTINCT customer_id) AS n_customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids,
       count(*) AS n_lines
FROM order_lines
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT customer_id) >= 2
