-- Every customer object of every status-200 page that is a JSON array (all crawls, repeats
-- kept) with its provenance, the id only when it is a JSON integer, and the nested fields
-- flattened to underscore names (a field below a value that is not an object is null).
WITH pages AS (
    SELECT page_id, fetched_at, body
    FROM customer_pages
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
),
elements AS (
    SELECT page_id, fetched_at, i AS position, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i FROM pages)
)
SELECT page_id, fetched_at, position,
       CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(e, '$.id')::BIGINT END AS id,
       json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.username') AS username,
       json_extract_string(e, '$.email') AS email,
       json_extract_string(e, '$.phone') AS phone,
       json_extract_string(e, '$.website') AS website,
       CASE WHEN json_type(e, '$.company') = 'OBJECT'
            THEN json_extract_string(e, '$.company.name') END AS company_name,
       CASE WHEN json_type(e, '$.company') = 'OBJECT'
            THEN json_extract_string(e, '$.company.catchPhrase') END AS company_catchPhrase,
       CASE WHEN json_type(e, '$.company') = 'OBJECT'
            THEN json_extract_string(e, '$.company.bs') END AS company_bs,
       CASE WHEN json_type(e, '$.address') = 'OBJECT'
            THEN json_extract_string(e, '$.address.street') END AS address_street,
       CASE WHEN json_type(e, '$.address') = 'OBJECT'
            THEN json_extract_string(e, '$.address.suite') END AS address_suite,
       CASE WHEN json_type(e, '$.address') = 'OBJECT'
            THEN json_extract_string(e, '$.address.city') END AS address_city,
       CASE WHEN json_type(e, '$.address') = 'OBJECT'
            THEN json_extract_string(e, '$.address.zipcode') END AS address_zipcode,
       CASE WHEN json_type(e, '$.address') = 'OBJECT' AND json_type(e, '$.address.geo') = 'OBJECT'
            THEN json_extract_string(e, '$.address.geo.lat') END AS address_geo_lat,
       CASE WHEN json_type(e, '$.address') = 'OBJECT' AND json_type(e, '$.address.geo') = 'OBJECT'
            THEN json_extract_string(e, '$.address.geo.lng') END AS address_geo_lng
FROM elements
WHERE json_type(e) = 'OBJECT'
