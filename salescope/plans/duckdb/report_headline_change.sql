-- Change of the top three lines' combined revenue between the last two months of
-- their trend, as a whole percent (halves to even) and headline text.
WITH history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM order_lines
  WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
  GROUP BY product_line
), ranked AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS slot, product_line
    FROM history) WHERE slot <= 3
), months AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
         coalesce(sum(o.quantity_ordered * o.price_each), 0) AS total
  FROM order_lines o JOIN ranked r ON o.product_line = r.product_line
  WHERE o.order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
  GROUP BY 1
), last_two AS (
  SELECT *, row_number() OVER (ORDER BY month_start DESC) AS pos FROM months
), pair AS (
  SELECT a.month_start, a.total, b.total AS previous_total,
         CAST(a.total * 100 AS HUGEINT) * 100 - CAST(b.total * 100 AS HUGEINT) * 100 AS n,
         CAST(b.total * 100 AS HUGEINT) AS d
  FROM last_two a JOIN last_two b ON a.pos = 1 AND b.pos = 2
), q AS (
  SELECT *, CASE WHEN d <> 0 THEN abs(n) // abs(d) END AS whole,
            CASE WHEN d <> 0 THEN abs(n) % abs(d) END AS rest FROM pair
), pct AS (
  SELECT month_start, total, previous_total,
    CAST((whole + CASE WHEN 2 * rest > abs(d) THEN 1 WHEN 2 * rest = abs(d) THEN whole % 2 ELSE 0 END)
         * CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END AS INTEGER) AS change_pct
  FROM q
)
SELECT month_start, CAST(total AS DECIMAL(33,2)) AS total, CAST(previous_total AS DECIMAL(33,2)) AS previous_total,
       change_pct,
       CASE WHEN change_pct >= 0 THEN '+ ' || CAST(change_pct AS VARCHAR) || '%'
            WHEN change_pct < 0 THEN ' ' || CAST(change_pct AS VARCHAR) || '%' END AS change_label
FROM pct
