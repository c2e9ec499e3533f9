-- Every line's peak month of M-11..M (missing months count as 0, earliest on a tie).
WITH w AS (
  SELECT product_line, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         quantity_ordered * price_each AS revenue
  FROM order_lines WHERE order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
), lines AS (SELECT DISTINCT product_line FROM w),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM range(CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS TIMESTAMP), CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
), grid AS (
  SELECT l.product_line, m.month_start,
         CAST(coalesce((SELECT sum(w.revenue) FROM w
                        WHERE w.product_line IS NOT DISTINCT FROM l.product_line AND w.month_start = m.month_start), 0)
              AS DECIMAL(33,2)) AS revenue
  FROM lines l CROSS JOIN months m
), best AS (
  SELECT *, row_number() OVER (PARTITION BY product_line ORDER BY revenue DESC, month_start ASC) AS pos FROM grid
)
SELECT product_line, month_start AS peak_month, strftime(month_start, '%b-%Y') AS month_label, revenue
FROM best WHERE pos = 1
