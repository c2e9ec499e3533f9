-- Trailing-year months in which a top-six history line has no row.
WITH h AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE) GROUP BY product_line
), r AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
           product_line FROM h) WHERE slot <= 6
), months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM range(CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS TIMESTAMP), CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
)
SELECT r.slot, r.product_line, m.month_start, strftime(m.month_start, '%b-%Y') AS month_label
FROM r CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM order_lines o
                  WHERE o.product_line = r.product_line
                    AND CAST(date_trunc('month', o.order_date) AS DATE) = m.month_start)
