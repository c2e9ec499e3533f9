-- Customers by the month of their first order and how many order in each later month.
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM a
), counts AS (
  SELECT cohort_month,
         CAST((year(month_start) * 12 + month(month_start)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS months_since,
         count(*) AS active
  FROM c GROUP BY 1, 2
)
SELECT x.cohort_month, x.months_since, s.active AS cohort_size, x.active,
       CAST(x.active AS DOUBLE) / s.active AS retention
FROM counts x JOIN counts s ON s.cohort_month = x.cohort_month AND s.months_since = 0
