-- Revisions naming a line the table does not hold, and whether the order is known.
SELECT r.revision_id, r.order_number, r.order_line_number, r.op, r.revised_at,
       EXISTS (SELECT 1 FROM order_lines o WHERE o.order_number = r.order_number) AS order_known
FROM order_revisions r
WHERE NOT EXISTS (SELECT 1 FROM order_lines o
                  WHERE o.order_number = r.order_number AND o.order_line_number = r.order_line_number)
