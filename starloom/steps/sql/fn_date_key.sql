-- Order dates as keys.
SELECT order_number,
  strftime(order_date, '%Y%m%d')::INT AS order_date_id
FROM order_headers
