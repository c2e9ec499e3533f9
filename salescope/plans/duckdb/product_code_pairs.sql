-- Pairs of different product codes held together by at least five orders.
WITH baskets AS (
  SELECT DISTINCT order_number, product_code FROM order_lines WHERE product_code IS NOT NULL
), per_code AS (
  SELECT product_code, count(*) AS baskets FROM baskets GROUP BY product_code
), pairs AS (
  SELECT a.product_code AS code_a, b.product_code AS code_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_code < b.product_code
  GROUP BY 1, 2
  HAVING count(*) >= 5
)
SELECT p.code_a, p.code_b, p.orders, CAST(p.orders AS DOUBLE) / c.baskets AS share_of_a
FROM pairs p JOIN per_code c ON c.product_code = p.code_a
