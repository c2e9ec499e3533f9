-- Order lines of the months M-11..M.
SELECT * FROM order_lines WHERE order_date >= CAST((SELECT CAST(date_trunc('month', max(order_date)) AS DATE) FROM order_lines) - INTERVAL 11 MONTH AS DATE)
