-- over: silver_sales
-- Active customers per first-order-month cohort and months since that month.
WITH active AS (
    SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS month_no
    FROM silver_sales
    WHERE order_date IS NOT NULL
),
cohort AS (
    SELECT customer_id, MIN(month_no) AS cohort_no FROM active GROUP BY customer_id
),
sizes AS (
    SELECT cohort_no, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_no
)
SELECT (c.cohort_no // 12)::INT AS cohort_year, (c.cohort_no % 12 + 1)::INT AS cohort_month,
       (a.month_no - c.cohort_no)::INT AS months_since, s.cohort_size,
       COUNT(*) AS active_customers, COUNT(*) / s.cohort_size AS retention
FROM active a
JOIN cohort c USING (customer_id)
JOIN sizes s USING (cohort_no)
GROUP BY c.cohort_no, a.month_no, s.cohort_size
