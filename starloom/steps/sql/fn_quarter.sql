-- The quarters of order dates.
SELECT order_number,
  quarter(order_date)::INT AS quarter_of_year
FROM order_headers
