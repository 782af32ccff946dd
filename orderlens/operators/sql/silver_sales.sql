-- over: bronze_customers, bronze_weather
-- The sales fact table: every order line whose customer has a current record and a current
-- weather reading, with the customer's name and coordinates and the reading's main fields.
SELECT o.customer_id, o.product_id, o.order_id, o.quantity,
       CASE WHEN NOT isnan(o.price) THEN o.price END AS price,
       CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(o.order_date AS DATE) END AS order_date,
       c.name AS customer_name, c.address_geo_lat, c.address_geo_lng,
       r.weather_description, r.main_temp, r.main_feels_like, r.main_humidity, r.wind_speed,
       r.clouds_all
FROM order_lines o
JOIN bronze_customers c ON o.customer_id = c.id
JOIN bronze_weather r ON o.customer_id = r.customer_id
