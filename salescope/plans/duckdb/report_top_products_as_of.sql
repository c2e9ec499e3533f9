-- The top three history lines as the table read at midnight UTC at the start
-- of the month of its latest load (rows loaded by then only).
WITH cutoff AS (SELECT date_trunc('month', max(loaded_at)) AS t FROM order_lines),
visible AS (SELECT * FROM order_lines WHERE loaded_at <= (SELECT t FROM cutoff)),
anchor AS (SELECT CAST(date_trunc('month', max(order_date)) AS DATE) AS m FROM visible),
history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM visible WHERE order_date < CAST((SELECT m FROM anchor) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
         product_line
  FROM history
)
SELECT slot, product_line FROM ranked WHERE slot <= 3
