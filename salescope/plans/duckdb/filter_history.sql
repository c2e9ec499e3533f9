-- Order lines of all months up to M-2.
SELECT * FROM order_lines WHERE order_date < CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 1 MONTH AS DATE)
