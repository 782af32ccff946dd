-- over: silver_sales
-- Support, confidence and lift of product pairs held together by at least three baskets; a
-- basket is the set of distinct products of one (order_id, customer_id).
WITH items AS (
    SELECT DISTINCT order_id, customer_id, product_id
    FROM silver_sales
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
baskets AS (
    SELECT COUNT(*)::DOUBLE AS b
    FROM (SELECT DISTINCT order_id, customer_id FROM silver_sales WHERE order_id IS NOT NULL)
),
item_counts AS (
    SELECT product_id, COUNT(*) AS n_item FROM items GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_baskets
    FROM items a
    JOIN items b ON a.order_id = b.order_id AND a.customer_id = b.customer_id
                AND a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 3
)
SELECT p.product_a, p.product_b, p.n_baskets, p.n_baskets / (SELECT b FROM baskets) AS support,
       p.n_baskets / ca.n_item AS confidence_a_b, p.n_baskets / cb.n_item AS confidence_b_a,
       p.n_baskets * (SELECT b FROM baskets) / (ca.n_item * cb.n_item) AS lift
FROM pairs p
JOIN item_counts ca ON ca.product_id = p.product_a
JOIN item_counts cb ON cb.product_id = p.product_b
