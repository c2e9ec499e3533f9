-- The best history line's two top history regions keyed by country (NA states split out).
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), best AS (
  SELECT product_line FROM history ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST LIMIT 1
), by_region AS (
  SELECT CASE WHEN territory = 'NA' THEN country || '-' || state ELSE country END AS region,
         sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE product_line = (SELECT product_line FROM best)
    AND order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
), regions AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS slot, region
    FROM by_region) WHERE slot <= 2
)
SELECT slot, region FROM regions
