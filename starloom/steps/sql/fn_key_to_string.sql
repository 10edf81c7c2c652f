-- Customer ids as text.
SELECT order_number,
  customer_id::VARCHAR AS customer_key
FROM order_headers
