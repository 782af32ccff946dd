-- over: customer_records
-- Per crawl run (the run parameter of the page URL): fetches, good pages, failed pages, records
-- and distinct integer customer ids received, and the fetch time span.
WITH pages AS (
    SELECT page_id, fetched_at,
           TRY_CAST(regexp_extract(url, '[?&]run=([0-9]+)(&|$)', 1) AS INT) AS run,
           COALESCE(status = 200
                    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY',
                    false) AS ok
    FROM customer_pages
),
fetches AS (
    SELECT run, COUNT(*) AS n_fetches, COUNT(*) FILTER (WHERE ok) AS n_ok,
           COUNT(*) FILTER (WHERE NOT ok) AS n_failed,
           MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
    FROM pages
    WHERE run IS NOT NULL
    GROUP BY run
),
received AS (
    SELECT p.run, COUNT(*) AS n_records, COUNT(DISTINCT r.id) AS n_customers
    FROM customer_records r
    JOIN pages p USING (page_id)
    WHERE p.run IS NOT NULL
    GROUP BY p.run
)
SELECT f.run, f.n_fetches, f.n_ok, f.n_failed, COALESCE(r.n_records, 0) AS n_records,
       COALESCE(r.n_customers, 0) AS n_customers, f.first_fetch, f.last_fetch
FROM fetches f
LEFT JOIN received r USING (run)
