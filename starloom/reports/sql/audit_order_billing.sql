-- Complete orders whose value, invoices and payments do not add up to the same amount.
WITH complete AS (
  SELECT order_number FROM invoices LEFT JOIN payments USING (invoice_number)
  GROUP BY ALL HAVING count(*) = count(invoice_date) AND count(*) = count(payment_date)
), sums AS (
  SELECT order_number, customer_id,
    (SELECT coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) FROM order_lines l
     WHERE l.order_number = o.order_number) AS ordered_usd,
    (SELECT coalesce(sum(usd_amount), 0) FROM invoices i JOIN invoice_amounts USING (invoice_number)
     WHERE i.order_number = o.order_number) AS invoiced_usd,
    (SELECT coalesce(sum(usd_amount), 0)
     FROM invoices i JOIN payments USING (invoice_number) JOIN payment_amounts USING (payment_number)
     WHERE i.order_number = o.order_number) AS paid_usd
  FROM order_headers o JOIN complete USING (order_number)
)
SELECT *, ordered_usd - invoiced_usd AS unbilled_usd, invoiced_usd - paid_usd AS unpaid_usd
FROM sums
WHERE ordered_usd <> invoiced_usd OR invoiced_usd <> paid_usd
