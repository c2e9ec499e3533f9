-- Revenue for every combination of line, territory and month with all subtotals.
WITH r AS (
  SELECT product_line, territory, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         quantity_ordered * price_each AS revenue
  FROM order_lines
), cube_rows AS (
  SELECT CAST(grouping(product_line, territory, month_start) AS INTEGER) AS level,
         product_line, territory, month_start,
         CAST(sum(revenue) AS DECIMAL(33,2)) AS revenue, count(*) AS line_count
  FROM r GROUP BY CUBE (product_line, territory, month_start)
)
SELECT * FROM cube_rows WHERE level <> 7
UNION ALL
SELECT 7, NULL, NULL, NULL, CAST(sum(revenue) AS DECIMAL(33,2)), count(*) FROM r
