-- Rows, nulls, NaNs and distinct non-null values (NaN counted once) of every order-line column.
SELECT 'order_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT order_id) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT customer_id) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT product_id) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT quantity) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'price' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE price IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(price)) AS n_nan,
       count(DISTINCT price) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT order_date) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE source_file IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT source_file) AS n_distinct
FROM order_lines
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT loaded_at) AS n_distinct
FROM order_lines
