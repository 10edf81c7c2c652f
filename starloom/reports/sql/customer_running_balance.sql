-- Charges and settlements per customer and day, with their running difference.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), placed AS (
  SELECT * FROM valued WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), first_payments AS (
  SELECT order_number, invoice_number, min(payment_date) AS paid_on
  FROM invoices LEFT JOIN payments USING (invoice_number)
  GROUP BY ALL
), settlements AS (
  SELECT order_number, max(paid_on) AS settled_on
  FROM first_payments
  GROUP BY 1
  HAVING count(paid_on) = count(*)
), activity(customer_id, activity_date, charged, settled) AS (
  SELECT customer_id, order_date, value, 0 FROM placed
  UNION ALL
  SELECT customer_id, settled_on, 0, value FROM placed JOIN settlements USING (order_number)
)
SELECT customer_id, activity_date, sum(charged) AS charged_usd, sum(settled) AS settled_usd,
  sum(sum(charged - settled)) OVER (PARTITION BY customer_id ORDER BY activity_date) AS balance_usd
FROM activity
GROUP BY customer_id, activity_date
