-- Per order month, rows and revenue loaded more than 30 days after midnight UTC of the order date.
WITH r AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         quantity_ordered * price_each AS revenue,
         epoch_us(loaded_at) > (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 30) * 86400000000 AS late,
         CAST(floor(epoch_us(loaded_at) / 86400000000) AS BIGINT) - CAST(order_date - DATE '1970-01-01' AS BIGINT) AS delay
  FROM order_lines WHERE order_date IS NOT NULL
)
SELECT month_start, count(*) AS rows, CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(revenue) AS DECIMAL(33,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN late THEN revenue END), 0) AS DECIMAL(33,2)) AS late_revenue,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY month_start
