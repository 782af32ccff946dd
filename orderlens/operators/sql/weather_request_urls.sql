-- over: bronze_customers
-- One lookup request per distinct coordinate text pair of the current customer records.
SELECT address_geo_lat AS lat, address_geo_lng AS lon,
       'http://weather.api.example/data/2.5/weather?lat=' || address_geo_lat
           || '&lon=' || address_geo_lng AS url,
       COUNT(*) AS n_customers
FROM bronze_customers
WHERE address_geo_lat IS NOT NULL AND address_geo_lng IS NOT NULL
GROUP BY address_geo_lat, address_geo_lng
