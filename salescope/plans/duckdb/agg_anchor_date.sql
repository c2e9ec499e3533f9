-- The latest order date.
SELECT max(order_date) AS anchor_date FROM order_lines
