-- Each line's revenue and its percent of all revenue.
WITH by_line AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue FROM order_lines GROUP BY product_line
)
SELECT product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue,
       CASE WHEN (SELECT sum(revenue) FROM by_line) <> 0
            THEN CAST(revenue AS DOUBLE) * 100 / CAST((SELECT sum(revenue) FROM by_line) AS DOUBLE) END AS share_pct
FROM by_line
