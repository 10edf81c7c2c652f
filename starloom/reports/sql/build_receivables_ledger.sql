-- What each invoice still owes once its customer's overpayments have covered the oldest ones.
WITH balances AS (
  SELECT invoice_number, customer_id, invoice_date,
    (SELECT coalesce(sum(usd_amount), 0) FROM invoice_amounts a
     WHERE a.invoice_number = i.invoice_number) AS invoiced_usd,
    (SELECT coalesce(sum(usd_amount), 0) FROM payments p JOIN payment_amounts USING (payment_number)
     WHERE p.invoice_number = i.invoice_number) AS paid_usd
  FROM invoices i LEFT JOIN order_headers USING (order_number)
), running AS (
  SELECT *, greatest(invoiced_usd - paid_usd, 0) AS shortfall,
    sum(shortfall) OVER (
      PARTITION BY customer_id ORDER BY invoice_date NULLS LAST, invoice_number) AS owed,
    sum(CASE WHEN customer_id IS NULL THEN 0 ELSE greatest(paid_usd - invoiced_usd, 0) END)
      OVER (PARTITION BY customer_id) AS surplus
  FROM balances
)
SELECT invoice_number, customer_id, invoiced_usd, paid_usd,
  least(owed, surplus) - least(owed - shortfall, surplus) AS credit_usd,
  shortfall - credit_usd AS open_usd
FROM running
