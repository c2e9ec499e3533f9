-- The :k product lines with most revenue over all months up to :lag months
-- before the month of the latest order date, ties broken by name.
WITH anchor AS (
  SELECT trunc(max(order_date), 'MM') AS m FROM sales
),
history AS (
  SELECT product_line, sum(quantity_ordered * price_each) AS revenue
  FROM sales
  WHERE order_date < add_months((SELECT m FROM anchor), 1 - :lag)
  GROUP BY product_line
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INT) AS slot,
       product_line,
       revenue
FROM history
ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST
LIMIT :k
