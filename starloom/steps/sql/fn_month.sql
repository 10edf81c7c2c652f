-- The months of order dates.
SELECT order_number,
  month(order_date)::INT AS month
FROM order_headers
