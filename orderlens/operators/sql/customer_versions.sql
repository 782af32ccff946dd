-- over: customer_records
-- Every version of every customer record with all 14 fields: a version starts at an id's first
-- record and whenever any field differs from the previous record of that id.
WITH ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id, position) AS seq,
           (name, username, email, phone, website, company_name, company_catchPhrase, company_bs,
            address_street, address_suite, address_city, address_zipcode, address_geo_lat,
            address_geo_lng) AS fields
    FROM customer_records
    WHERE id IS NOT NULL
),
starts AS (
    SELECT *
    FROM (SELECT *, lag(fields) OVER (PARTITION BY id ORDER BY seq) AS previous FROM ordered)
    WHERE previous IS NULL OR previous IS DISTINCT FROM fields
)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY seq)::INT AS version,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to,
       lead(seq) OVER (PARTITION BY id ORDER BY seq) IS NULL AS is_current,
       name, username, email, phone, website, company_name, company_catchPhrase, company_bs,
       address_street, address_suite, address_city, address_zipcode, address_geo_lat,
       address_geo_lng
FROM starts
