-- The document rows of the orders that were neither cancelled nor placeholder-dated.
SELECT o.order_number, i.invoice_number, p.payment_number,
  strftime(o.order_date, '%Y%m%d')::INT AS order_date_id
FROM order_headers o
LEFT JOIN invoices i ON i.order_number = o.order_number
LEFT JOIN payments p ON p.invoice_number = i.invoice_number
WHERE o.order_date IS DISTINCT FROM DATE '1970-01-01'
  AND o.order_number NOT IN (SELECT order_number FROM order_changes WHERE op = 'delete')
