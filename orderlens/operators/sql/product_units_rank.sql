-- over: top_selling_products
-- Dense rank of every product by units sold (equal units share a rank).
SELECT product_id, quantity,
       DENSE_RANK() OVER (ORDER BY quantity DESC)::INT AS units_rank
FROM top_selling_products
