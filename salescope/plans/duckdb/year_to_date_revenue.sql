-- Calendar-year-to-date revenue of every line at each month with rows.
WITH m AS (
  SELECT product_line, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         CAST(coalesce(sum(quantity_ordered * price_each), 0) AS DECIMAL(33,2)) AS revenue
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT product_line, month_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_line, year(month_start) ORDER BY month_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(33,2)) AS ytd_revenue
FROM m
