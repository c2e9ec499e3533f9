-- Revenue per month label.
SELECT strftime(CAST(date_trunc('month', order_date) AS DATE), '%b-%Y') AS month_label,
       CAST(sum(quantity_ordered * price_each) AS DECIMAL(33,2)) AS revenue
FROM order_lines GROUP BY 1
