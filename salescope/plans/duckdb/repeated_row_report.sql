-- Exact repeats per UTC load month and the revenue their extra copies add.
WITH g AS (
  SELECT order_number, order_line_number, order_date, customer_id, product_code, product_line,
         quantity_ordered, price_each, territory, country, state, city, status, order_comment, loaded_at,
         count(*) AS copies
  FROM order_lines
  GROUP BY ALL
)
SELECT CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS load_month,
       CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows,
       CAST(coalesce(sum(quantity_ordered * price_each * (copies - 1)), 0) AS DECIMAL(33,2)) AS extra_revenue
FROM g GROUP BY 1
