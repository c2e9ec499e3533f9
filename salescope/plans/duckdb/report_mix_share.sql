-- Whole-percent share (halves to even) of each top-six history line within the six lines' total.
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), mix AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS slot,
           product_line, revenue FROM history) WHERE slot <= 6
), parts AS (
  SELECT slot, product_line, CAST(revenue * 100 AS HUGEINT) * 100 AS n,
         CAST((SELECT sum(revenue) FROM mix) * 100 AS HUGEINT) AS d
  FROM mix
), q AS (
  SELECT *, abs(n) // abs(d) AS whole, abs(n) % abs(d) AS rest FROM parts WHERE d <> 0
)
SELECT p.slot, p.product_line,
  CAST(CASE WHEN q.whole IS NULL THEN NULL ELSE
       (q.whole + CASE WHEN 2 * q.rest > abs(q.d) THEN 1 WHEN 2 * q.rest = abs(q.d) THEN q.whole % 2 ELSE 0 END)
       * CASE WHEN (q.n < 0) <> (q.d < 0) THEN -1 ELSE 1 END END AS INTEGER) AS share_pct
FROM parts p LEFT JOIN q ON p.slot = q.slot
