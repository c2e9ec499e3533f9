-- The five product codes with most history revenue within each typed product line.
WITH h AS (
  SELECT product_line, product_code, sum(quantity_ordered * price_each) AS revenue, count(*) AS line_count
  FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line, product_code
), r AS (
  SELECT product_line,
         CAST(row_number() OVER (PARTITION BY product_line
                                 ORDER BY revenue DESC NULLS LAST, product_code ASC NULLS LAST) AS INTEGER) AS slot,
         product_code, CAST(revenue AS DECIMAL(33,2)) AS revenue, line_count
  FROM h
)
SELECT * FROM r WHERE slot <= 5
