-- The last day of each order's year.
SELECT order_number,
  (date_trunc('year', order_date) + INTERVAL 1 YEAR)::DATE - 1 AS year_end
FROM order_headers
