-- Orders that the first run left open.
SELECT DISTINCT o.order_number, o.customer_id, o.order_date
FROM order_headers o
LEFT JOIN invoices i
  ON i.order_number = o.order_number AND i.entered_at <= TIMESTAMP '2022-08-11 07:00'
LEFT JOIN payments p
  ON p.invoice_number = i.invoice_number AND p.entered_at <= TIMESTAMP '2022-08-11 07:00'
WHERE o.entered_at <= TIMESTAMP '2022-08-11 07:00'
  AND (i.invoice_date IS NULL OR p.payment_date IS NULL)
