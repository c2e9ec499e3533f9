-- Every territory-keyed region's peak month of M-11..M over all lines (missing months are 0).
WITH w AS (
  SELECT CASE WHEN territory = 'NA' THEN country || '-' || state ELSE territory END AS region,
         CAST(date_trunc('month', order_date) AS DATE) AS month_start, quantity_ordered * price_each AS revenue
  FROM order_lines WHERE order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
), keys AS (SELECT DISTINCT region FROM w),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM range(CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS TIMESTAMP), CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) + INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
), sums AS (SELECT region, month_start, sum(revenue) AS revenue FROM w GROUP BY 1, 2),
grid AS (
  SELECT k.region, m.month_start, CAST(coalesce(s.revenue, 0) AS DECIMAL(33,2)) AS revenue
  FROM keys k CROSS JOIN months m
  LEFT JOIN sums s ON s.region IS NOT DISTINCT FROM k.region AND s.month_start = m.month_start
), best AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, month_start ASC) AS pos,
         CAST(revenue * 100 AS HUGEINT) AS c FROM grid
)
SELECT region, month_start AS peak_month, strftime(month_start, '%b-%Y') AS month_label, revenue,
       format('{:,}', (abs(c) // 100 + CASE WHEN abs(c) % 100 > 50 THEN 1
                                            WHEN abs(c) % 100 = 50 THEN (abs(c) // 100) % 2 ELSE 0 END)
                      * CASE WHEN c < 0 THEN -1 ELSE 1 END) AS revenue_label
FROM best WHERE pos = 1
