-- Each line's monthly revenue against the same month one year earlier.
WITH m AS (
  SELECT product_line, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         CAST(coalesce(sum(quantity_ordered * price_each), 0) AS DECIMAL(33,2)) AS revenue
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_line, a.month_start, a.revenue,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(33,2)) AS prior_revenue,
       CASE WHEN coalesce(b.revenue, 0) <> 0
            THEN CAST(a.revenue - b.revenue AS DOUBLE) * 100 / CAST(b.revenue AS DOUBLE) END AS yoy_pct
FROM m a LEFT JOIN m b
  ON a.product_line IS NOT DISTINCT FROM b.product_line
 AND b.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
