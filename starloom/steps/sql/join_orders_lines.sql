-- Orders with their lines.
SELECT o.order_number, o.customer_id, o.order_date, l.product_id, l.quantity, l.usd_amount
FROM order_headers o LEFT JOIN order_lines l ON l.order_number = o.order_number
