-- Rows per table and days between business date and entry.
WITH delays(table_name, delay_days) AS (
  SELECT 'order_headers', entered_at::DATE - order_date FROM order_headers
  UNION ALL SELECT 'invoices', entered_at::DATE - invoice_date FROM invoices
  UNION ALL SELECT 'payments', entered_at::DATE - payment_date FROM payments
)
SELECT table_name, delay_days::INT AS delay_days, count(*) AS row_count,
  sum(count(*)) OVER (PARTITION BY table_name ORDER BY delay_days)
    / sum(count(*)) OVER (PARTITION BY table_name) AS cumulative_share
FROM delays
WHERE delay_days IS NOT NULL
GROUP BY table_name, delays.delay_days
