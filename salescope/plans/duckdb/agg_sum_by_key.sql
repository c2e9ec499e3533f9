-- Revenue per product line.
SELECT product_line, CAST(sum(quantity_ordered * price_each) AS DECIMAL(33,2)) AS revenue
FROM order_lines GROUP BY product_line
