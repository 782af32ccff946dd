-- over: silver_sales, sales_trends_monthly, sales_trends_quarterly, total_sales_by_customer, top_selling_customers, top_selling_products
-- Four cross-checks between the gold reports and the fact table; passed when both sides agree
-- to 1e-9 of the larger magnitude (or are both 0).
WITH sides AS (
    SELECT 'monthly_vs_quarterly_revenue' AS "check",
           COALESCE((SELECT SUM(CAST(total_sales AS DECIMAL(38, 10))) FROM sales_trends_monthly), 0)::DOUBLE AS left_value,
           COALESCE((SELECT SUM(CAST(total_sales AS DECIMAL(38, 10))) FROM sales_trends_quarterly), 0)::DOUBLE AS right_value
    UNION ALL
    SELECT 'monthly_vs_quarterly_units',
           COALESCE((SELECT SUM(quantity) FROM sales_trends_monthly), 0)::DOUBLE,
           COALESCE((SELECT SUM(quantity) FROM sales_trends_quarterly), 0)::DOUBLE
    UNION ALL
    SELECT 'customer_revenue_vs_silver',
           COALESCE((SELECT SUM(CAST(total_sales AS DECIMAL(38, 10))) FROM total_sales_by_customer), 0)::DOUBLE,
           COALESCE((SELECT SUM(CAST(quantity * price AS DECIMAL(38, 10))) FROM silver_sales), 0)::DOUBLE
    UNION ALL
    SELECT 'customer_units_vs_product_units',
           COALESCE((SELECT SUM(quantity) FROM top_selling_customers), 0)::DOUBLE,
           (COALESCE((SELECT SUM(quantity) FROM top_selling_products), 0)
            + COALESCE((SELECT SUM(quantity) FROM silver_sales WHERE product_id IS NULL), 0))::DOUBLE
)
SELECT "check", left_value, right_value,
       (left_value = 0 AND right_value = 0)
       OR abs(left_value - right_value) <= 1e-9 * greatest(abs(left_value), abs(right_value))
           AS passed
FROM sides
