-- The age of orders on one day.
SELECT order_number,
  DATE '2022-08-11' AS as_of,
  (DATE '2022-08-11' - order_date)::INT AS age_days
FROM order_headers
