-- The ten customers with most revenue within each territory, all months.
WITH c AS (
  SELECT territory, customer_id, sum(quantity_ordered * price_each) AS revenue,
         count(DISTINCT order_number) AS orders
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT territory,
         CAST(row_number() OVER (PARTITION BY territory ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS INTEGER) AS slot,
         customer_id, CAST(revenue AS DECIMAL(33,2)) AS revenue, orders
  FROM c
)
SELECT * FROM r WHERE slot <= 10
