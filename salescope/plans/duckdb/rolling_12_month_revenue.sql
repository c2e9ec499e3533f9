-- Every line's gap-free monthly revenue from its first month through M and the trailing twelve-month total.
WITH m AS (
  SELECT product_line, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         coalesce(sum(quantity_ordered * price_each), 0) AS revenue
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
), firsts AS (SELECT product_line, min(month_start) AS first_month FROM m GROUP BY 1),
grid AS (
  SELECT f.product_line, CAST(g.m AS DATE) AS month_start
  FROM firsts f, LATERAL (SELECT * FROM range(CAST(f.first_month AS TIMESTAMP),
                                              CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)) g
), filled AS (
  SELECT g.product_line, g.month_start, CAST(coalesce(m.revenue, 0) AS DECIMAL(33,2)) AS revenue
  FROM grid g LEFT JOIN m ON g.product_line IS NOT DISTINCT FROM m.product_line AND g.month_start = m.month_start
)
SELECT product_line, month_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_line ORDER BY month_start
                               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(33,2)) AS revenue_12m
FROM filled
