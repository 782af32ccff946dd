-- Every weather lookup classified (ok, bad_body, http_error, transport_error) with the number
-- of conditions an ok answer reports.
WITH classified AS (
    SELECT request_id, customer_id, requested_at, status, body,
           CASE WHEN status IS NULL THEN 'transport_error'
                WHEN status <> 200 THEN 'http_error'
                WHEN COALESCE((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) THEN 'ok'
                ELSE 'bad_body' END AS outcome
    FROM weather_responses
)
SELECT request_id, customer_id, requested_at, status, outcome,
       CASE WHEN outcome = 'ok'
            THEN COALESCE(json_array_length(body, '$.weather'), 0)::INT END AS n_conditions
FROM classified
