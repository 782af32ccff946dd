-- The current weather reading per customer: status-200 responses whose body is a JSON object,
-- latest by (requested_at, request_id); the first weather condition only; nested fields
-- flattened to underscore names.
SELECT customer_id,
       json_extract_string(body, '$.base') AS base,
       TRY_CAST(json_extract_string(body, '$.visibility') AS BIGINT) AS visibility,
       TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) AS dt,
       TRY_CAST(json_extract_string(body, '$.timezone') AS BIGINT) AS timezone,
       TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
       json_extract_string(body, '$.name') AS name,
       TRY_CAST(json_extract_string(body, '$.cod') AS BIGINT) AS cod,
       TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS coord_lon,
       TRY_CAST(json_extract_string(body, '$.coord.lat') AS DOUBLE) AS coord_lat,
       TRY_CAST(json_extract_string(body, '$.weather[0].id') AS BIGINT) AS weather_id,
       json_extract_string(body, '$.weather[0].main') AS weather_main,
       json_extract_string(body, '$.weather[0].description') AS weather_description,
       json_extract_string(body, '$.weather[0].icon') AS weather_icon,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS main_temp,
       TRY_CAST(json_extract_string(body, '$.main.feels_like') AS DOUBLE) AS main_feels_like,
       TRY_CAST(json_extract_string(body, '$.main.temp_min') AS DOUBLE) AS main_temp_min,
       TRY_CAST(json_extract_string(body, '$.main.temp_max') AS DOUBLE) AS main_temp_max,
       TRY_CAST(json_extract_string(body, '$.main.pressure') AS BIGINT) AS main_pressure,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS BIGINT) AS main_humidity,
       TRY_CAST(json_extract_string(body, '$.main.sea_level') AS BIGINT) AS main_sea_level,
       TRY_CAST(json_extract_string(body, '$.main.grnd_level') AS BIGINT) AS main_grnd_level,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract_string(body, '$.wind.deg') AS BIGINT) AS wind_deg,
       TRY_CAST(json_extract_string(body, '$.wind.gust') AS DOUBLE) AS wind_gust,
       TRY_CAST(json_extract_string(body, '$.clouds.all') AS BIGINT) AS clouds_all,
       TRY_CAST(json_extract_string(body, '$.sys.sunrise') AS BIGINT) AS sys_sunrise,
       TRY_CAST(json_extract_string(body, '$.sys.sunset') AS BIGINT) AS sys_sunset,
       TRY_CAST(json_extract_string(body, '$.rain."1h"') AS DOUBLE) AS rain_1h
FROM weather_responses
WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC,
                                                          request_id DESC) = 1
