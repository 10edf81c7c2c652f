-- Fact keys that are null, in the first run's dimensions, or missing from them.
WITH fact AS (
  SELECT order_date, invoice_date, payment_date, c.id, c.entered_at
  FROM order_headers o
  LEFT JOIN invoices i ON i.order_number = o.order_number
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number
  LEFT JOIN (SELECT id, min(entered_at) AS entered_at FROM customers GROUP BY id) c
    ON c.id = o.customer_id
), keys(column_name, key, is_known) AS (
  SELECT 'order_date_id', order_date::VARCHAR, year(order_date) = 2022 FROM fact
  UNION ALL SELECT 'invoice_date_id', invoice_date::VARCHAR, year(invoice_date) = 2022 FROM fact
  UNION ALL SELECT 'payment_date_id', payment_date::VARCHAR, year(payment_date) = 2022 FROM fact
  UNION ALL SELECT 'customer_id', id::VARCHAR, entered_at <= TIMESTAMP '2022-08-11 07:00' FROM fact
)
SELECT column_name,
  count(is_row) FILTER (key IS NULL) AS null_rows,
  count(key) FILTER (is_known) AS matched_rows,
  count(key) FILTER (NOT is_known) AS dangling_rows,
  count(DISTINCT key) FILTER (NOT is_known) AS dangling_keys
FROM (VALUES ('order_date_id'), ('invoice_date_id'), ('payment_date_id'), ('customer_id'))
  names(column_name)
LEFT JOIN (SELECT *, true AS is_row FROM keys) USING (column_name)
GROUP BY ALL
