-- Selling revenue against list value by catalogue line and month.
SELECT c.product_line, CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
       CAST(sum(o.quantity_ordered * o.price_each) AS DECIMAL(33,2)) AS revenue,
       CAST(sum(o.quantity_ordered * c.msrp) AS DECIMAL(33,2)) AS list_value,
       CASE WHEN sum(o.quantity_ordered * c.msrp) <> 0
            THEN CAST(sum(o.quantity_ordered * o.price_each) AS DOUBLE) / CAST(sum(o.quantity_ordered * c.msrp) AS DOUBLE) END
         AS realisation
FROM order_lines o JOIN product_catalog c ON o.product_code = c.product_code
WHERE o.quantity_ordered IS NOT NULL AND o.price_each IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
