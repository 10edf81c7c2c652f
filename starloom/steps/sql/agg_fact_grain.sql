-- Totals from joining the single lines first and grouping afterwards.
SELECT c.id AS customer_id, o.order_number, i.invoice_number, p.payment_number,
  coalesce(sum(quantity), 0)::BIGINT AS total_order_quantity,
  coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS total_order_usd_amount
FROM order_headers o
LEFT JOIN invoices i ON i.order_number = o.order_number
LEFT JOIN payments p ON p.invoice_number = i.invoice_number
LEFT JOIN (SELECT DISTINCT id FROM customers) c ON c.id = o.customer_id
LEFT JOIN order_lines l ON l.order_number = o.order_number
GROUP BY 1, 2, 3, 4
