-- Distinct customers and orders, and lines, per month and territory.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, territory,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM order_lines
WHERE order_date IS NOT NULL
GROUP BY 1, 2
