-- Orders with their invoices.
SELECT o.order_number, o.customer_id, o.order_date, i.invoice_number, i.invoice_date
FROM order_headers o LEFT JOIN invoices i ON i.order_number = o.order_number
