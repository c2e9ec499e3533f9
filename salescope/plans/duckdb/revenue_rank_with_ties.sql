-- Every history line's revenue with its competition rank (NULL revenue last).
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
)
SELECT product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM history
