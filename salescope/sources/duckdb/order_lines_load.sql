-- Every stored order line in the report schema with its month.
SELECT order_date, product_line, quantity_ordered, price_each, territory, country, state,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start
FROM order_lines
