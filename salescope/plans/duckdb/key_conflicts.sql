-- Lines stored in more than one distinct version, with first and last load and values.
WITH v AS (SELECT DISTINCT * FROM order_lines),
s AS (
  SELECT *, count(*) OVER k AS versions, min(loaded_at) OVER k AS first_loaded_at,
         max(loaded_at) OVER k AS last_loaded_at
  FROM v WINDOW k AS (PARTITION BY order_number, order_line_number)
), t AS (
  SELECT *, sum(CASE WHEN loaded_at = first_loaded_at THEN 1 ELSE 0 END) OVER k AS n_first,
            sum(CASE WHEN loaded_at = last_loaded_at THEN 1 ELSE 0 END) OVER k AS n_last
  FROM s WINDOW k AS (PARTITION BY order_number, order_line_number)
)
SELECT order_number, order_line_number, max(versions) AS versions,
       max(first_loaded_at) AS first_loaded_at, max(last_loaded_at) AS last_loaded_at,
       max(CASE WHEN loaded_at = first_loaded_at AND n_first = 1 THEN quantity_ordered END) AS first_quantity,
       max(CASE WHEN loaded_at = last_loaded_at AND n_last = 1 THEN quantity_ordered END) AS last_quantity,
       max(CASE WHEN loaded_at = first_loaded_at AND n_first = 1 THEN price_each END) AS first_price,
       max(CASE WHEN loaded_at = last_loaded_at AND n_last = 1 THEN price_each END) AS last_price
FROM t WHERE versions >= 2
GROUP BY order_number, order_line_number
