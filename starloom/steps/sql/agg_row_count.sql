-- Rows per table entered by the first run.
SELECT 'customers' AS table_name, count(*) AS row_count
FROM customers WHERE entered_at <= TIMESTAMP '2022-08-11 07:00'
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS row_count
FROM order_headers WHERE entered_at <= TIMESTAMP '2022-08-11 07:00'
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS row_count
FROM order_lines WHERE entered_at <= TIMESTAMP '2022-08-11 07:00'
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS row_count
FROM invoices WHERE entered_at <= TIMESTAMP '2022-08-11 07:00'
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count
FROM payments WHERE entered_at <= TIMESTAMP '2022-08-11 07:00'
