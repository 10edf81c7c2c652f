-- Orders with their customer, if known.
SELECT o.order_number, c.id AS customer_id, o.order_date
FROM order_headers o LEFT JOIN (SELECT DISTINCT id FROM customers) c ON c.id = o.customer_id
