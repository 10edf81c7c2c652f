-- Every day of every year that a document is dated in.
WITH years AS (
  SELECT year(order_date) AS y FROM order_headers
  UNION SELECT year(invoice_date) FROM invoices
  UNION SELECT year(payment_date) FROM payments
), days(day) AS (
  SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
  FROM years
)
SELECT strftime(day, '%Y%m%d')::INT AS id, day AS date, month(day)::INT AS month,
  quarter(day)::INT AS quarter_of_year, year(day)::INT AS year, isodow(day) IN (6, 7) AS is_weekend
FROM days
