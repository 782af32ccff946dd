-- over: bronze_customers, weather_response_outcomes
-- Mean line amount per weather description of the reading in force on each order's day: the
-- customer's latest ok reading whose calendar day is on or before the order day.
WITH lines AS (
    SELECT o.customer_id, CAST(o.order_date AS DATE) AS order_day,
           o.quantity * CASE WHEN NOT isnan(o.price) THEN o.price END AS amount
    FROM order_lines o
    WHERE o.customer_id IN (SELECT id FROM bronze_customers)
      AND regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(o.order_date AS DATE) IS NOT NULL
),
readings AS (
    SELECT w.customer_id, CAST(w.requested_at AS DATE) AS reading_day, w.requested_at,
           w.request_id, json_extract_string(w.body, '$.weather[0].description') AS description
    FROM weather_responses w
    JOIN weather_response_outcomes r USING (request_id)
    WHERE r.outcome = 'ok'
),
matched AS (
    SELECT l.amount,
           arg_max({'d': r.description}, (r.requested_at, r.request_id)).d AS description
    FROM (SELECT *, row_number() OVER () AS line_no FROM lines) l
    JOIN readings r ON r.customer_id = l.customer_id AND r.reading_day <= l.order_day
    GROUP BY l.line_no, l.amount
)
SELECT description AS weather_description, COUNT(*) AS n_lines,
       SUM(CAST(amount AS DECIMAL(38, 10)))::DOUBLE / NULLIF(COUNT(amount), 0) AS avg_sale
FROM matched
WHERE description IS NOT NULL
GROUP BY description
