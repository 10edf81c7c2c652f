-- Whether there are orders in 2022, and outside it.
SELECT EXISTS (SELECT 1 FROM order_headers WHERE year(order_date) = 2022) AS any_in_year,
  EXISTS (SELECT 1 FROM order_headers WHERE year(order_date) <> 2022) AS any_outside_year
