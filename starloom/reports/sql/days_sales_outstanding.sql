-- Per month, the value first invoiced in it and the value invoiced but not settled at its end.
WITH first_payments AS (
  SELECT order_number, invoice_number, invoice_date, min(payment_date) AS paid_on
  FROM invoices LEFT JOIN payments USING (invoice_number)
  GROUP BY ALL
), milestones AS (
  SELECT order_number, min(invoice_date) AS invoiced_on,
    CASE WHEN count(paid_on) = count(*) THEN max(paid_on) END AS settled_on
  FROM first_payments
  GROUP BY 1
), billed AS (
  SELECT order_number, invoiced_on, settled_on,
    coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers JOIN milestones USING (order_number) LEFT JOIN order_lines USING (order_number)
  GROUP BY ALL
), months AS (
  SELECT m::DATE AS month_start, last_day(m) AS month_end
  FROM generate_series(DATE '2021-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) s(m)
), totals AS (
  SELECT month_start, day(month_end) AS days,
    coalesce(sum(value) FILTER (invoiced_on >= month_start), 0) AS invoiced_usd,
    coalesce(sum(value) FILTER (settled_on IS NULL OR settled_on > month_end), 0) AS receivable_usd
  FROM months LEFT JOIN billed ON invoiced_on <= month_end
  GROUP BY ALL
)
SELECT month_start, invoiced_usd, receivable_usd,
  CASE WHEN invoiced_usd > 0 THEN receivable_usd::DOUBLE / invoiced_usd::DOUBLE * days END
    AS days_outstanding
FROM totals
