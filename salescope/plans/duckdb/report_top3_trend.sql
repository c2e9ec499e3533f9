-- Monthly revenue of the 3 top history lines over the months M-11..M; a month
-- is present when it holds a row of a ranked line; empty cells are 0.
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), ranked AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS slot, product_line
    FROM history) WHERE slot <= 3
), window_rows AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, r.slot,
         o.quantity_ordered * o.price_each AS revenue
  FROM order_lines o JOIN ranked r ON o.product_line = r.product_line
  WHERE o.order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
)
SELECT month_start, strftime(month_start, '%b-%Y') AS month_label,
  CAST(coalesce(sum(CASE WHEN slot = 1 THEN revenue END), 0) AS DECIMAL(33,2)) AS p1,
  CAST(coalesce(sum(CASE WHEN slot = 2 THEN revenue END), 0) AS DECIMAL(33,2)) AS p2,
  CAST(coalesce(sum(CASE WHEN slot = 3 THEN revenue END), 0) AS DECIMAL(33,2)) AS p3
FROM window_rows GROUP BY month_start
