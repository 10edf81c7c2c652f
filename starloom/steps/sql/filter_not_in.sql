-- Orders whose date is neither the placeholder nor null.
SELECT order_number, customer_id, order_date
FROM order_headers
WHERE order_date NOT IN (DATE '1970-01-01')
