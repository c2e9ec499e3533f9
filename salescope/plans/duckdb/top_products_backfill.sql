-- The top three history lines as the deck of every anchor month would have ranked them.
WITH anchors AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS anchor_month
  FROM order_lines WHERE order_date IS NOT NULL
), h AS (
  SELECT a.anchor_month, o.product_line, sum(o.quantity_ordered * o.price_each) AS revenue
  FROM anchors a JOIN order_lines o
    ON o.order_date < CAST(a.anchor_month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2
), r AS (
  SELECT anchor_month,
         CAST(row_number() OVER (PARTITION BY anchor_month
                                 ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS slot,
         product_line, CAST(revenue AS DECIMAL(33,2)) AS revenue
  FROM h
)
SELECT * FROM r WHERE slot <= 3
