-- over: customer_records
-- The current customer record per integer id: latest by (fetched_at, page_id, array position).
SELECT id, name, username, email, phone, website, company_name, company_catchPhrase, company_bs,
       address_street, address_suite, address_city, address_zipcode, address_geo_lat,
       address_geo_lng
FROM customer_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC,
                                                 position DESC) = 1
