-- Quantity per order.
SELECT order_number, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM order_headers LEFT JOIN order_lines USING (order_number)
GROUP BY 1
