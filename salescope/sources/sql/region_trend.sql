-- Monthly revenue of the best history product line over the trailing twelve
-- months, in its two best history regions. The order lines are aggregated once,
-- by line, region and month; windows over that aggregate find the line and the
-- regions. The CTE named sales replaces the view for everything after it, while
-- its own body still reads the registered view.
WITH sales AS (
  SELECT product_line,
         CASE WHEN territory = 'NA' THEN concat(country, '-', state) ELSE territory END AS region,
         trunc(order_date, 'MM') AS month_start,
         sum(quantity_ordered * price_each) AS revenue
  FROM sales
  WHERE order_date IS NOT NULL
  GROUP BY ALL
),
with_history AS (
  SELECT *, max(month_start) OVER () AS anchor_month,
         CASE WHEN month_start < add_months(max(month_start) OVER (), -1) THEN revenue END AS history,
         month_start < add_months(max(month_start) OVER (), -1) AS in_history
  FROM sales
),
regions AS (
  SELECT product_line, region, sum(history) AS revenue
  FROM with_history WHERE in_history
  GROUP BY product_line, region
),
lines AS (
  SELECT *, sum(revenue) OVER (PARTITION BY product_line) AS line_revenue FROM regions
),
ranked AS (
  SELECT *,
         dense_rank() OVER (ORDER BY line_revenue DESC NULLS LAST, product_line NULLS LAST) AS line_slot,
         row_number() OVER (PARTITION BY product_line ORDER BY revenue DESC NULLS LAST, region NULLS LAST) AS slot
  FROM lines
)
SELECT month_start, date_format(month_start, 'MMM-yyyy') AS month_label,
       CAST(sum(h.revenue) FILTER (WHERE slot = 1) AS DECIMAL(33,2)) AS r1,
       CAST(sum(h.revenue) FILTER (WHERE slot = 2) AS DECIMAL(33,2)) AS r2
FROM with_history h
JOIN ranked r ON h.product_line = r.product_line AND h.region = r.region
WHERE line_slot = 1 AND slot <= 2 AND month_start >= add_months(anchor_month, -11)
GROUP BY month_start
