-- Monthly order values taken once per order and once per fact row.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), fan_out AS (
  SELECT o.order_number, count(*) AS row_count
  FROM order_headers o
  LEFT JOIN invoices i ON i.order_number = o.order_number
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number
  GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
  sum(row_count)::BIGINT AS fact_rows, sum(value) AS source_amount,
  sum(value * row_count) AS fact_amount, fact_amount - source_amount AS overcount
FROM valued JOIN fan_out USING (order_number)
GROUP BY 1
