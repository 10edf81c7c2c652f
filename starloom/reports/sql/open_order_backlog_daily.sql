-- Every day against every order outstanding on it.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), milestones AS (
  SELECT o.order_number, coalesce(min(invoice_date), 'infinity') AS invoiced_on,
    coalesce(min(payment_date), 'infinity') AS paid_on
  FROM order_headers o
  LEFT JOIN invoices i ON i.order_number = o.order_number
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number
  GROUP BY 1
), days(day) AS (
  SELECT unnest(generate_series(DATE '2021-01-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE
)
SELECT day AS snapshot_date,
  count(value) FILTER (invoiced_on > day) AS awaiting_invoice,
  count(value) FILTER (invoiced_on <= day) AS awaiting_payment,
  coalesce(sum(value) FILTER (invoiced_on > day), 0) AS awaiting_invoice_usd,
  coalesce(sum(value) FILTER (invoiced_on <= day), 0) AS awaiting_payment_usd
FROM days
LEFT JOIN (valued JOIN milestones USING (order_number)) ON order_date <= day AND day < paid_on
GROUP BY day
