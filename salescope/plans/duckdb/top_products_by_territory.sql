-- The three top history lines within each territory (NULL territory is one).
WITH history AS (
  SELECT territory, product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY territory, product_line
), ranked AS (
  SELECT territory,
         CAST(row_number() OVER (PARTITION BY territory
                                 ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
         product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue
  FROM history
)
SELECT * FROM ranked WHERE slot <= 3
