-- Quantity times unit price.
SELECT order_number, product_id, quantity * usd_amount::DECIMAL(28, 2) AS line_amount
FROM order_lines
