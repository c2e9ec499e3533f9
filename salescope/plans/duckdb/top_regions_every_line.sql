-- Every line's two top history regions (territory key, NA states split out).
WITH h AS (
  SELECT product_line, CASE WHEN territory = 'NA' THEN country || '-' || state ELSE territory END AS region,
         sum(quantity_ordered * price_each) AS revenue
  FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2
), r AS (
  SELECT product_line,
         CAST(row_number() OVER (PARTITION BY product_line
                                 ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS slot,
         region, CAST(revenue AS DECIMAL(33,2)) AS revenue
  FROM h
)
SELECT * FROM r WHERE slot <= 2
