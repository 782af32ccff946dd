-- Every order_date text that is not an exact ISO calendar day, with the reason and its count.
SELECT order_date,
       CASE WHEN order_date IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'format'
            ELSE 'calendar' END AS problem,
       COUNT(*) AS n_lines
FROM order_lines
WHERE order_date IS NULL
   OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR TRY_CAST(order_date AS DATE) IS NULL
GROUP BY order_date
