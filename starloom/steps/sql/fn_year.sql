-- The years of order dates.
SELECT order_number,
  year(order_date)::INT AS year
FROM order_headers
