-- Order lines of the anchor month.
SELECT * FROM order_lines WHERE order_date >= (SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines)
