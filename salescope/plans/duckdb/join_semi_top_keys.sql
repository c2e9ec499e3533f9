-- Order lines whose product line is one of the three top history lines.
WITH h AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE) GROUP BY 1
), top3 AS (
  SELECT product_line FROM h ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST LIMIT 3
)
SELECT * FROM order_lines WHERE product_line IN (SELECT product_line FROM top3)
