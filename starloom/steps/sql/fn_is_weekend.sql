-- Whether order dates fall on a weekend.
SELECT order_number,
  isodow(order_date) IN (6, 7) AS is_weekend
FROM order_headers
