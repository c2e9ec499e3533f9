-- Each country's six top history lines and their whole-percent share (halves to even) of the six.
WITH h AS (
  SELECT country, product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY country, product_line
), r AS (
  SELECT * FROM (
    SELECT country, CAST(row_number() OVER (PARTITION BY country
                                            ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
           product_line, revenue FROM h) WHERE slot <= 6
), t AS (
  SELECT r.*, sum(revenue) OVER (PARTITION BY country) AS total FROM r
), parts AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) * 100 AS n, CAST(total * 100 AS HUGEINT) AS d FROM t
)
SELECT country, slot, product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue,
  CAST(CASE WHEN n IS NULL OR d IS NULL OR d = 0 THEN NULL ELSE
       (abs(n) // abs(d) + CASE WHEN 2 * (abs(n) % abs(d)) > abs(d) THEN 1
                                WHEN 2 * (abs(n) % abs(d)) = abs(d) THEN (abs(n) // abs(d)) % 2 ELSE 0 END)
       * CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END END AS INTEGER) AS share_pct
FROM parts
