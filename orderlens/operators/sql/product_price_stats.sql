-- Unit price spread per product over lines with a real price; the median averages the two
-- middle prices when the count is even.
SELECT product_id,
       count(*) AS n_lines,
       min(price) AS min_price,
       max(price) AS max_price,
       avg(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price
FROM order_lines
WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY product_id
