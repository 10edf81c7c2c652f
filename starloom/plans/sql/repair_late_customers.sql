-- The first run's fact with every customer that is known by now.
WITH runs(run_no, run_at) AS (
  VALUES
    (1, TIMESTAMP '2022-08-11 07:00')
), run_totals AS (
  SELECT run_no, order_number, sum(quantity) AS quantity,
    sum(quantity * usd_amount::DECIMAL(28, 2)) AS amount
  FROM runs JOIN order_lines ON entered_at <= run_at
  GROUP BY ALL
), builds AS (
  -- The complete fact as each run would build it from nothing.
  SELECT
    r.run_no,
    strftime(o.order_date, '%Y%m%d')::INT AS order_date_id,
    strftime(i.invoice_date, '%Y%m%d')::INT AS invoice_date_id,
    strftime(p.payment_date, '%Y%m%d')::INT AS payment_date_id,
    c.id AS customer_id,
    o.order_number,
    i.invoice_number,
    p.payment_number,
    coalesce(t.quantity, 0)::BIGINT AS total_order_quantity,
    coalesce(t.amount, 0)::DECIMAL(38, 2) AS total_order_usd_amount,
    coalesce(i.invoice_date - o.order_date, 0)::INT AS order_to_invoice_lag_days,
    coalesce(p.payment_date - i.invoice_date, 0)::INT AS invoice_to_payment_lag_days
  FROM runs r
  JOIN order_headers o ON o.entered_at <= run_at
  LEFT JOIN invoices i ON i.order_number = o.order_number AND i.entered_at <= run_at
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number AND p.entered_at <= run_at
  LEFT JOIN (SELECT id, min(entered_at) AS entered_at FROM customers GROUP BY id) c
    ON c.id = o.customer_id AND c.entered_at <= run_at
  LEFT JOIN run_totals t ON t.order_number = o.order_number AND t.run_no = r.run_no
)
SELECT b.* EXCLUDE (run_no) REPLACE (c.id AS customer_id),
  b.customer_id IS NULL AND c.id IS NOT NULL AS repaired
FROM builds b
JOIN order_headers o ON o.order_number = b.order_number
LEFT JOIN (SELECT DISTINCT id FROM customers) c ON c.id = o.customer_id
