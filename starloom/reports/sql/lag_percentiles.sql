-- Nearest-rank percentiles, picked from each month's sorted lags.
WITH lags(stage, started, days) AS (
  SELECT 'order_to_invoice', order_date, invoice_date - order_date
  FROM invoices JOIN order_headers USING (order_number)
  UNION ALL
  SELECT 'invoice_to_payment', invoice_date, payment_date - invoice_date
  FROM payments JOIN invoices USING (invoice_number)
)
SELECT stage, date_trunc('month', started)::DATE AS start_month, count(*) AS lag_count,
  avg(days) AS mean_days,
  list_sort(list(days))[(50 * count(*) + 99) // 100]::INT AS p50_days,
  list_sort(list(days))[(90 * count(*) + 99) // 100]::INT AS p90_days,
  list_sort(list(days))[(99 * count(*) + 99) // 100]::INT AS p99_days
FROM lags
WHERE days IS NOT NULL
GROUP BY 1, 2
