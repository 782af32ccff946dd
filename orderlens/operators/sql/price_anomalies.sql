-- over: product_price_stats
-- Order lines priced above twice or below half their product's median price.
SELECT o.order_id, o.customer_id, o.product_id, o.price, s.median_price,
       CASE WHEN s.median_price <> 0 THEN o.price / s.median_price END AS ratio,
       o.source_file, o.loaded_at
FROM order_lines o
JOIN product_price_stats s USING (product_id)
WHERE o.price IS NOT NULL AND NOT isnan(o.price)
  AND (o.price > 2 * s.median_price OR o.price < 0.5 * s.median_price)
