-- Stored spellings of product lines grouped by NFC, trimmed, lower-case form.
WITH b AS (
  SELECT product_line AS variant, count(*) AS line_count,
         CAST(sum(quantity_ordered * price_each) AS DECIMAL(33,2)) AS revenue
  FROM order_lines WHERE product_line IS NOT NULL GROUP BY 1
), n AS (SELECT lower(trim(nfc_normalize(variant))) AS normal_form, * FROM b)
SELECT normal_form, variant, line_count, revenue,
       count(*) OVER (PARTITION BY normal_form) AS variants
FROM n
