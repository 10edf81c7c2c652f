-- The order numbers on invoices.
SELECT order_number FROM invoices
