-- Lines whose typed product line differs from the catalogue's, and whether only the spelling differs.
SELECT o.product_code, c.product_line AS catalog_line, o.product_line AS typed_line,
       count(*) AS line_count, CAST(sum(o.quantity_ordered * o.price_each) AS DECIMAL(33,2)) AS revenue,
       coalesce(lower(trim(nfc_normalize(o.product_line))) = lower(trim(nfc_normalize(c.product_line))), false)
         AS variant_only
FROM order_lines o JOIN product_catalog c ON o.product_code = c.product_code
WHERE o.product_line IS NULL OR o.product_line <> c.product_line
GROUP BY 1, 2, 3
