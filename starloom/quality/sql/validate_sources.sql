-- Failing and total rows per table and rule.
SELECT 'customers' AS table_name, 'repeated_id' AS rule_name,
  count(id) - count(DISTINCT id) AS failed_rows, count(*) AS total_rows
FROM customers
UNION ALL
SELECT 'customers', 'null_id',
  count(*) FILTER (id IS NULL), count(*)
FROM customers
UNION ALL
SELECT 'order_headers', 'null_date',
  count(*) FILTER (order_date IS NULL), count(*)
FROM order_headers
UNION ALL
SELECT 'order_headers', 'unknown_customer',
  count(*) FILTER (id IS NULL), count(*)
FROM order_headers LEFT JOIN (SELECT DISTINCT id FROM customers) ON id = customer_id
UNION ALL
SELECT 'order_lines', 'unknown_order',
  count(*) FILTER (o.order_number IS NULL), count(*)
FROM order_lines l LEFT JOIN order_headers o ON o.order_number = l.order_number
UNION ALL
SELECT 'order_lines', 'unknown_product',
  count(*) FILTER (id IS NULL), count(*)
FROM order_lines LEFT JOIN products ON id = product_id
UNION ALL
SELECT 'order_lines', 'null_measure',
  count(*) FILTER (quantity IS NULL OR usd_amount IS NULL), count(*)
FROM order_lines
UNION ALL
SELECT 'invoices', 'null_date',
  count(*) FILTER (invoice_date IS NULL), count(*)
FROM invoices
UNION ALL
SELECT 'invoices', 'unknown_order',
  count(*) FILTER (o.order_number IS NULL), count(*)
FROM invoices i LEFT JOIN order_headers o ON o.order_number = i.order_number
UNION ALL
SELECT 'invoices', 'before_order',
  count(*) FILTER (invoice_date < order_date), count(*)
FROM invoices i LEFT JOIN order_headers o ON o.order_number = i.order_number
UNION ALL
SELECT 'payments', 'null_date',
  count(*) FILTER (payment_date IS NULL), count(*)
FROM payments
UNION ALL
SELECT 'payments', 'unknown_invoice',
  count(*) FILTER (i.invoice_number IS NULL), count(*)
FROM payments p LEFT JOIN invoices i ON i.invoice_number = p.invoice_number
UNION ALL
SELECT 'payments', 'before_invoice',
  count(*) FILTER (payment_date < invoice_date), count(*)
FROM payments p LEFT JOIN invoices i ON i.invoice_number = p.invoice_number
