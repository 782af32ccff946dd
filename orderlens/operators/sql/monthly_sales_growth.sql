-- over: sales_trends_monthly
-- Revenue change against the calendar month before and the running revenue total.
SELECT m.order_year::INT AS order_year, m.order_month::INT AS order_month, m.total_sales,
       p.total_sales AS prev_total_sales,
       CASE WHEN p.total_sales IS NOT NULL AND p.total_sales <> 0
            THEN (m.total_sales - p.total_sales) / p.total_sales END AS growth,
       SUM(m.total_sales) OVER (ORDER BY m.order_year, m.order_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_total_sales
FROM sales_trends_monthly m
LEFT JOIN sales_trends_monthly p
  ON p.order_year * 12 + p.order_month = m.order_year * 12 + m.order_month - 1
