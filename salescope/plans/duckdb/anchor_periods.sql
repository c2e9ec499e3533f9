-- The anchor date and month, the end of history, the start of the trailing year
-- and the number of rows in the anchor month.
WITH a AS (SELECT max(order_date) AS anchor_date FROM order_lines)
SELECT a.anchor_date,
       CAST(year(a.anchor_date) * 100 + month(a.anchor_date) AS INTEGER) AS anchor_month,
       CAST(date_trunc('month', a.anchor_date) - INTERVAL 2 MONTH AS DATE) AS history_end,
       CAST(date_trunc('month', a.anchor_date) - INTERVAL 11 MONTH AS DATE) AS trailing_start,
       (SELECT count(*) FROM order_lines
        WHERE order_date >= CAST(date_trunc('month', a.anchor_date) AS DATE)) AS anchor_month_rows
FROM a
