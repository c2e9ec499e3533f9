-- Codes on order lines that the catalogue does not hold, NULL included.
SELECT o.product_code, count(*) AS line_count,
       CAST(sum(o.quantity_ordered * o.price_each) AS DECIMAL(33,2)) AS revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_code = o.product_code)
GROUP BY o.product_code
