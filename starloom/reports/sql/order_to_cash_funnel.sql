-- Orders and value per month and stage.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), stages AS (
  SELECT o.order_number, date_trunc('month', o.order_date)::DATE AS order_month,
    CASE
      WHEN count(i.invoice_number) = 0 THEN 'uninvoiced'
      WHEN count(p.payment_number) = 0 THEN 'unpaid'
      WHEN count(p.payment_number) < count(*) THEN 'partly_paid'
      ELSE 'paid'
    END AS stage
  FROM order_headers o
  LEFT JOIN invoices i ON i.order_number = o.order_number
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number
  GROUP BY 1, 2
)
SELECT order_month, stage, count(*) AS order_count, sum(value) AS usd_amount,
  count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS order_share
FROM valued JOIN stages USING (order_number)
GROUP BY order_month, stage
