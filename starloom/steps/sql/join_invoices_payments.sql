-- Invoices with their payments.
SELECT i.invoice_number, i.order_number, i.invoice_date, p.payment_number, p.payment_date
FROM invoices i LEFT JOIN payments p ON p.invoice_number = i.invoice_number
