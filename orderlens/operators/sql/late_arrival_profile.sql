-- Days from order day to landing day per order month, over lines whose order_date is an
-- exact yyyy-MM-dd calendar day; a line is late after more than three days.
WITH dated AS (
    SELECT CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS d,
           CAST(loaded_at AS DATE) AS landed
    FROM order_lines
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT CAST(year(d) AS INTEGER) AS order_year,
       CAST(month(d) AS INTEGER) AS order_month,
       count(*) AS n_lines,
       count(*) FILTER (WHERE landed - d > 3) AS n_late,
       CAST(max(landed - d) AS INTEGER) AS max_delay_days
FROM dated
WHERE d IS NOT NULL
GROUP BY 1, 2
