-- Monthly revenue per region: country-state inside territory 'NA', else the country.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CASE WHEN territory = 'NA' THEN country || '-' || state ELSE country END AS region,
       CAST(sum(quantity_ordered * price_each) AS DECIMAL(33,2)) AS revenue,
       count(*) AS line_count
FROM order_lines
GROUP BY 1, 2
