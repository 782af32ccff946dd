-- over: bronze_customers
-- Emails (trimmed, lower-cased) held by two or more current customer records.
WITH normalized AS (
    SELECT id, lower(trim(email)) AS email_norm FROM bronze_customers
)
SELECT email_norm, COUNT(DISTINCT id) AS n_customers, list_sort(list(DISTINCT id)) AS ids
FROM normalized
WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm
HAVING COUNT(DISTINCT id) >= 2
