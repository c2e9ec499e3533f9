-- Peak month of each regional series of the best line (empty cells 0, earliest month on a tie).
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), best AS (
  SELECT product_line FROM history ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST LIMIT 1
), by_region AS (
  SELECT CASE WHEN territory = 'NA' THEN country || '-' || state ELSE territory END AS region,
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
, trend AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, r.slot,
         o.quantity_ordered * o.price_each AS revenue
  FROM (SELECT *, CASE WHEN territory = 'NA' THEN country || '-' || state ELSE territory END AS region
        FROM order_lines
        WHERE product_line = (SELECT product_line FROM best)
          AND order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)) o
  JOIN regions r ON o.region = r.region
), wide AS (
  SELECT month_start, strftime(month_start, '%b-%Y') AS month_label,
         CAST(sum(CASE WHEN slot = 1 THEN revenue END) AS DECIMAL(33,2)) AS r1,
         CAST(sum(CASE WHEN slot = 2 THEN revenue END) AS DECIMAL(33,2)) AS r2
  FROM trend GROUP BY month_start
), long AS (
  SELECT w.month_start, w.month_label, r.slot, r.region,
         CAST(coalesce(CASE WHEN r.slot = 1 THEN w.r1 ELSE w.r2 END, 0) AS DECIMAL(33,2)) AS revenue
  FROM wide w CROSS JOIN regions r
), best_rows AS (
  SELECT *, row_number() OVER (PARTITION BY slot ORDER BY revenue DESC, month_start ASC) AS pos FROM long
), cents AS (
  SELECT slot, region, month_label, revenue, CAST(revenue * 100 AS HUGEINT) AS c FROM best_rows WHERE pos = 1
), whole AS (
  SELECT *, (abs(c) // 100 + CASE WHEN abs(c) % 100 > 50 THEN 1 WHEN abs(c) % 100 = 50 THEN (abs(c) // 100) % 2 ELSE 0 END)
            * CASE WHEN c < 0 THEN -1 ELSE 1 END AS w
  FROM cents
)
SELECT slot, region, month_label, revenue, format('{:,}', w) AS revenue_label FROM whole
