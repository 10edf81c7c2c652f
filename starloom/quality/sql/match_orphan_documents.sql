-- References without a parent, and the parent that matches loosely.
WITH numbers(table_name, kind, number) AS (
  -- A null table name marks a parent's own number.
  SELECT 'order_lines', 'order', order_number FROM order_lines
  UNION ALL SELECT 'invoices', 'order', order_number FROM invoices
  UNION ALL SELECT 'payments', 'invoice', invoice_number FROM payments
  UNION ALL SELECT NULL, 'order', order_number FROM order_headers
  UNION ALL SELECT NULL, 'invoice', invoice_number FROM invoices
), loosened AS (
  SELECT *,
    translate(trim(number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      AS loose
  FROM numbers
), orphans AS (
  SELECT r.*, count(*) AS row_count
  FROM loosened r
  ANTI JOIN (SELECT * FROM numbers WHERE table_name IS NULL) USING (kind, number)
  WHERE r.table_name IS NOT NULL
  GROUP BY ALL
)
SELECT table_name, number AS typed_number, row_count,
  (SELECT min(p.number) FROM loosened p
   WHERE p.table_name IS NULL AND p.kind = o.kind AND p.loose = o.loose) AS suggested_number,
  CASE
    WHEN number IS NULL THEN 'missing'
    WHEN (kind, loose) IN (SELECT (kind, loose) FROM loosened WHERE table_name IS NULL)
      THEN 'repairable'
    ELSE 'unknown'
  END AS status
FROM orphans o
