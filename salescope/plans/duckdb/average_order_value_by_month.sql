-- Orders per month with the mean and largest order value.
WITH o AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, order_number,
         sum(quantity_ordered * price_each) AS value
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, count(*) AS orders, CAST(avg(value) AS DOUBLE) AS avg_order_value,
       CAST(max(value) AS DECIMAL(33,2)) AS max_order_value
FROM o GROUP BY month_start
