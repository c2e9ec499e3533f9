-- The six product lines with most revenue in the months up to M-2, with that revenue.
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
         product_line, revenue
  FROM history
)
SELECT slot, product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue FROM ranked WHERE slot <= 6
