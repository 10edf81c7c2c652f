-- The Kaplan-Meier estimate per invoice year.
WITH durations AS (
  SELECT year(invoice_date)::INT AS invoice_year, min(payment_date) AS paid_on,
    greatest(coalesce(paid_on, DATE '2023-03-31') - invoice_date, 0)::INT AS duration_days
  FROM invoices i
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number AND payment_date <= DATE '2023-03-31'
  WHERE invoice_date <= DATE '2023-03-31'
  GROUP BY i.invoice_number, invoice_date
), counts AS (
  SELECT invoice_year, duration_days,
    (sum(count(*)) OVER (PARTITION BY invoice_year ORDER BY duration_days DESC))::BIGINT AS at_risk,
    count(paid_on) AS paid_count, count(*) - count(paid_on) AS censored_count
  FROM durations
  GROUP BY invoice_year, duration_days
)
SELECT *,
  product(1 - paid_count / at_risk) OVER (PARTITION BY invoice_year ORDER BY duration_days)
    AS unpaid_share
FROM counts
