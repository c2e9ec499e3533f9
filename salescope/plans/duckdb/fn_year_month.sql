-- Each month present with its line count and YYYYMM key.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS line_count,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS year_month
FROM order_lines GROUP BY 1, 3
