-- Each top-three history line's revenue in the last month of its trend, with a
-- whole-number label (halves to even, thousands separators).
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), ranked AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
           product_line FROM history) WHERE slot <= 3
), window_rows AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, r.slot,
         o.quantity_ordered * o.price_each AS revenue
  FROM order_lines o JOIN ranked r ON o.product_line = r.product_line
  WHERE o.order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
), last_month AS (
  SELECT max(month_start) AS m FROM window_rows
), cells AS (
  SELECT r.slot, r.product_line,
         CAST(coalesce((SELECT sum(t.revenue) FROM window_rows t
                        WHERE t.slot = r.slot AND t.month_start = (SELECT m FROM last_month)), 0) AS DECIMAL(33,2)) AS revenue
  FROM ranked r WHERE (SELECT m FROM last_month) IS NOT NULL
), whole AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) AS c FROM cells
)
SELECT slot, product_line, revenue,
  format('{:,}', (abs(c) // 100 + CASE WHEN abs(c) % 100 > 50 THEN 1 WHEN abs(c) % 100 = 50 THEN (abs(c) // 100) % 2 ELSE 0 END)
                 * CASE WHEN c < 0 THEN -1 ELSE 1 END) AS revenue_label
FROM whole
