-- Lines breaking each validity rule; every rule has a row, zero included.
WITH flags AS (
    SELECT order_id IS NULL AS missing_order_id,
           customer_id IS NULL AS missing_customer_id,
           product_id IS NULL AS missing_product_id,
           quantity IS NULL AS missing_quantity,
           coalesce(quantity <= 0, false) AS non_positive_quantity,
           price IS NULL OR isnan(price) AS missing_price,
           coalesce(price <= 0 AND NOT isnan(price), false) AS non_positive_price,
           NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false)
               AS bad_order_date
    FROM order_lines)
SELECT 'missing_order_id' AS rule, count(*) FILTER (WHERE missing_order_id) AS n_lines FROM flags
UNION ALL SELECT 'missing_customer_id', count(*) FILTER (WHERE missing_customer_id) FROM flags
UNION ALL SELECT 'missing_product_id', count(*) FILTER (WHERE missing_product_id) FROM flags
UNION ALL SELECT 'missing_quantity', count(*) FILTER (WHERE missing_quantity) FROM flags
UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE non_positive_quantity) FROM flags
UNION ALL SELECT 'missing_price', count(*) FILTER (WHERE missing_price) FROM flags
UNION ALL SELECT 'non_positive_price', count(*) FILTER (WHERE non_positive_price) FROM flags
UNION ALL SELECT 'bad_order_date', count(*) FILTER (WHERE bad_order_date) FROM flags
