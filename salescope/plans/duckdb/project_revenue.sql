-- Each order line's revenue, NULL when a factor is NULL.
SELECT order_number, order_line_number, quantity_ordered, price_each,
       quantity_ordered * price_each AS revenue
FROM order_lines
