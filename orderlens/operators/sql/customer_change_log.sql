-- over: customer_versions
-- Each field that changed between consecutive versions of a customer record.
WITH paired AS (
    SELECT v.id, v.version, v.valid_from AS changed_at,
           unnest([
               {'field': 'name', 'old': p.name, 'new': v.name},
               {'field': 'username', 'old': p.username, 'new': v.username},
               {'field': 'email', 'old': p.email, 'new': v.email},
               {'field': 'phone', 'old': p.phone, 'new': v.phone},
               {'field': 'website', 'old': p.website, 'new': v.website},
               {'field': 'company_name', 'old': p.company_name, 'new': v.company_name},
               {'field': 'company_catchPhrase', 'old': p.company_catchPhrase, 'new': v.company_catchPhrase},
               {'field': 'company_bs', 'old': p.company_bs, 'new': v.company_bs},
               {'field': 'address_street', 'old': p.address_street, 'new': v.address_street},
               {'field': 'address_suite', 'old': p.address_suite, 'new': v.address_suite},
               {'field': 'address_city', 'old': p.address_city, 'new': v.address_city},
               {'field': 'address_zipcode', 'old': p.address_zipcode, 'new': v.address_zipcode},
               {'field': 'address_geo_lat', 'old': p.address_geo_lat, 'new': v.address_geo_lat},
               {'field': 'address_geo_lng', 'old': p.address_geo_lng, 'new': v.address_geo_lng}
           ]) AS c
    FROM customer_versions v
    JOIN customer_versions p ON p.id = v.id AND p.version = v.version - 1
)
SELECT id, version, c.field AS field, changed_at, c.old AS old_value, c.new AS new_value
FROM paired
WHERE c.old IS DISTINCT FROM c.new
