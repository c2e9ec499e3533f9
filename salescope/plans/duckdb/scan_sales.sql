-- The order lines in the seven-column report schema.
SELECT order_date, product_line, quantity_ordered, price_each, territory, country, state FROM order_lines
