-- Order lines in other types.
SELECT order_number, product_id::VARCHAR AS product_id, quantity::BIGINT AS quantity,
  usd_amount::DECIMAL(38, 2) AS usd_amount, entered_at::DATE AS entered_at
FROM order_lines
