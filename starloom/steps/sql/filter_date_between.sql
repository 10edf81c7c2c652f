-- Orders dated in 2022.
SELECT order_number, customer_id, order_date
FROM order_headers
WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
