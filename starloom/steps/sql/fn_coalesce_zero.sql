-- Line measures without nulls.
SELECT order_number, coalesce(quantity, 0) AS quantity,
  coalesce(usd_amount, 0)::DECIMAL(38, 2) AS usd_amount
FROM order_lines
