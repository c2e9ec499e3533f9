-- The distinct product lines as stored.
SELECT DISTINCT product_line FROM order_lines
