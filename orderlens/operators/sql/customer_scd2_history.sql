-- over: customer_versions
-- Type-2 history of customer records: every version with its validity interval.
SELECT id, version, valid_from, valid_to, is_current, name, email, phone, address_city,
       address_geo_lat, address_geo_lng
FROM customer_versions
