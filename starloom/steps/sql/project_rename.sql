-- Two customer columns, renamed.
SELECT id AS customer_id, name AS customer_name FROM customers
