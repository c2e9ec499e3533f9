-- Month M's top three lines with six whole-dollar monthly totals (halves away
-- from zero) and two percent comparisons from the unrounded sums, rounded half
-- away from zero to two places; a zero base reads 0.00%. Integer cents keep
-- every rounding exact.
WITH anchor AS (SELECT (SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) AS m),
current_month AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines WHERE order_date >= (SELECT m FROM anchor) GROUP BY product_line
),
top3 AS (
  SELECT product_line FROM current_month
  ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST LIMIT 3
),
recent AS (
  SELECT o.product_line,
         (SELECT year(m) * 12 + month(m) FROM anchor) - (year(o.order_date) * 12 + month(o.order_date)) AS ago,
         o.quantity_ordered * o.price_each AS revenue
  FROM order_lines o JOIN top3 t ON o.product_line = t.product_line
  WHERE o.order_date >= CAST((SELECT m FROM anchor) - INTERVAL 5 MONTH AS DATE)
),
cents AS (
  SELECT product_line,
    CAST(coalesce(sum(CASE WHEN ago = 5 THEN revenue END), 0) * 100 AS HUGEINT) AS pm5,
    CAST(coalesce(sum(CASE WHEN ago = 4 THEN revenue END), 0) * 100 AS HUGEINT) AS pm4,
    CAST(coalesce(sum(CASE WHEN ago = 3 THEN revenue END), 0) * 100 AS HUGEINT) AS pm3,
    CAST(coalesce(sum(CASE WHEN ago = 2 THEN revenue END), 0) * 100 AS HUGEINT) AS pm2,
    CAST(coalesce(sum(CASE WHEN ago = 1 THEN revenue END), 0) * 100 AS HUGEINT) AS pm1,
    CAST(coalesce(sum(CASE WHEN ago = 0 THEN revenue END), 0) * 100 AS HUGEINT) AS cm
  FROM recent GROUP BY product_line
),
ratios AS (
  SELECT *, (cm - pm1) * 10000 AS n1, pm1 AS d1,
         (cm + pm1 + pm2 - pm3 - pm4 - pm5) * 10000 AS n2, (pm3 + pm4 + pm5) AS d2
  FROM cents
),
hundredths AS (
  SELECT *,
    CASE WHEN d1 = 0 THEN 0 ELSE ((2 * abs(n1) + abs(d1)) // (2 * abs(d1)))
         * CASE WHEN (n1 < 0) <> (d1 < 0) THEN -1 ELSE 1 END END AS q1,
    CASE WHEN d2 = 0 THEN 0 ELSE ((2 * abs(n2) + abs(d2)) // (2 * abs(d2)))
         * CASE WHEN (n2 < 0) <> (d2 < 0) THEN -1 ELSE 1 END END AS q2
  FROM ratios
)
SELECT product_line,
  CAST(CASE WHEN pm5 >= 0 THEN (pm5 + 50) // 100 ELSE -((50 - pm5) // 100) END AS DECIMAL(33,0)) AS pm5,
  CAST(CASE WHEN pm4 >= 0 THEN (pm4 + 50) // 100 ELSE -((50 - pm4) // 100) END AS DECIMAL(33,0)) AS pm4,
  CAST(CASE WHEN pm3 >= 0 THEN (pm3 + 50) // 100 ELSE -((50 - pm3) // 100) END AS DECIMAL(33,0)) AS pm3,
  CAST(CASE WHEN pm2 >= 0 THEN (pm2 + 50) // 100 ELSE -((50 - pm2) // 100) END AS DECIMAL(33,0)) AS pm2,
  CAST(CASE WHEN pm1 >= 0 THEN (pm1 + 50) // 100 ELSE -((50 - pm1) // 100) END AS DECIMAL(33,0)) AS pm1,
  CAST(CASE WHEN cm >= 0 THEN (cm + 50) // 100 ELSE -((50 - cm) // 100) END AS DECIMAL(33,0)) AS cm,
  CASE WHEN q1 < 0 THEN '-' ELSE '' END || CAST(abs(q1) // 100 AS VARCHAR) || '.'
    || lpad(CAST(abs(q1) % 100 AS VARCHAR), 2, '0') || '%' AS cm_vs_pm,
  CASE WHEN q2 < 0 THEN '-' ELSE '' END || CAST(abs(q2) // 100 AS VARCHAR) || '.'
    || lpad(CAST(abs(q2) % 100 AS VARCHAR), 2, '0') || '%' AS c3m_vs_p3m
FROM hundredths
