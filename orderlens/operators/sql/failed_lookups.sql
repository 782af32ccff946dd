-- over: weather_response_outcomes, bronze_customers, bronze_weather
-- Customers with a current record but no reading: their requests and the lines they lose.
WITH missing AS (
    SELECT id AS customer_id FROM bronze_customers
    WHERE id NOT IN (SELECT customer_id FROM bronze_weather)
),
requests AS (
    SELECT customer_id, COUNT(*) AS n_requests,
           arg_max({'s': status, 'o': outcome}, (requested_at, request_id)) AS last
    FROM weather_response_outcomes
    GROUP BY customer_id
),
lost AS (
    SELECT customer_id, COUNT(*) AS lost_lines FROM order_lines GROUP BY customer_id
)
SELECT m.customer_id, COALESCE(r.n_requests, 0) AS n_requests, r.last.s AS last_status,
       r.last.o AS last_outcome,
       COALESCE(l.lost_lines, 0) AS lost_lines
FROM missing m
LEFT JOIN requests r USING (customer_id)
LEFT JOIN lost l USING (customer_id)
