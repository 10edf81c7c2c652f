-- Fact rows without an invoice date or a payment date.
SELECT o.order_number, i.invoice_number, p.payment_number,
  strftime(invoice_date, '%Y%m%d')::INT AS invoice_date_id,
  strftime(payment_date, '%Y%m%d')::INT AS payment_date_id
FROM order_headers o
LEFT JOIN invoices i ON i.order_number = o.order_number
LEFT JOIN payments p ON p.invoice_number = i.invoice_number
WHERE invoice_date IS NULL OR payment_date IS NULL
