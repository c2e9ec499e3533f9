-- Month-on-month and three-month comparisons of every line with rows in M-5..M.
WITH r AS (
  SELECT product_line,
         (SELECT year(m) * 12 + month(m) FROM (SELECT (SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) AS m)) - (year(order_date) * 12 + month(order_date)) AS ago,
         quantity_ordered * price_each AS revenue
  FROM order_lines WHERE order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 5 MONTH AS DATE)
), s AS (
  SELECT product_line,
    CAST(coalesce(sum(CASE WHEN ago = 0 THEN revenue END), 0) AS DECIMAL(33,2)) AS cm,
    CAST(coalesce(sum(CASE WHEN ago = 1 THEN revenue END), 0) AS DECIMAL(33,2)) AS pm,
    CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 2 THEN revenue END), 0) AS DECIMAL(33,2)) AS c3m,
    CAST(coalesce(sum(CASE WHEN ago BETWEEN 3 AND 5 THEN revenue END), 0) AS DECIMAL(33,2)) AS p3m
  FROM r GROUP BY product_line
)
SELECT product_line, cm, pm, c3m, p3m,
       CASE WHEN pm <> 0 THEN CAST(cm - pm AS DOUBLE) * 100 / CAST(pm AS DOUBLE) END AS cm_vs_pm_pct,
       CASE WHEN p3m <> 0 THEN CAST(c3m - p3m AS DOUBLE) * 100 / CAST(p3m AS DOUBLE) END AS c3m_vs_p3m_pct
FROM s
