-- The first day of each order's year.
SELECT order_number,
  date_trunc('year', order_date)::DATE AS year_start
FROM order_headers
