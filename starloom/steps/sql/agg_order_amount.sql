-- Value per order.
SELECT order_number, coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS usd_amount
FROM order_headers LEFT JOIN order_lines USING (order_number)
GROUP BY 1
