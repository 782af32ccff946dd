-- over: bronze_customers, bronze_weather
-- Order lines kept and lost at each join step of the fact table.
WITH tagged AS (
    SELECT o.customer_id IN (SELECT id FROM bronze_customers) AS has_record,
           o.customer_id IN (SELECT customer_id FROM bronze_weather) AS has_reading
    FROM order_lines o
)
SELECT 'all_lines' AS stage, COUNT(*) AS n_lines FROM tagged
UNION ALL
SELECT 'no_customer', COUNT(*) FROM tagged WHERE has_record IS NOT TRUE
UNION ALL
SELECT 'no_weather', COUNT(*) FROM tagged WHERE has_record AND has_reading IS NOT TRUE
UNION ALL
SELECT 'in_silver', COUNT(*) FROM tagged WHERE has_record AND has_reading
