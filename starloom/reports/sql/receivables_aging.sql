-- Orders with invoices unpaid at the end of 2022, per customer and age.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), unpaid AS (
  SELECT order_number, count(*) AS invoice_count, DATE '2022-12-31' - min(invoice_date) AS age
  FROM invoices
  ANTI JOIN (SELECT * FROM payments WHERE payment_date <= DATE '2022-12-31') USING (invoice_number)
  WHERE invoice_date <= DATE '2022-12-31'
  GROUP BY 1
)
SELECT customer_id,
  CASE
    WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+'
  END AS age_bucket,
  count(*) AS order_count, sum(invoice_count)::BIGINT AS unpaid_invoices, sum(value) AS usd_amount,
  max(age)::INT AS oldest_days
FROM valued JOIN unpaid USING (order_number)
GROUP BY 1, 2
