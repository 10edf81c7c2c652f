-- The run log, from building every order anew on every single day.
WITH runs AS (
  SELECT unnest(generate_series(
    TIMESTAMP '2022-08-11 07:00', TIMESTAMP '2023-04-01 07:00', INTERVAL 1 DAY)) AS run_at
), states AS (
  SELECT run_at, o.order_number, count(*) AS row_count,
    bool_or(i.invoice_date IS NULL OR p.payment_date IS NULL) AS is_open
  FROM runs
  JOIN order_headers o ON o.entered_at <= run_at
  LEFT JOIN invoices i ON i.order_number = o.order_number AND i.entered_at <= run_at
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number AND p.entered_at <= run_at
  GROUP BY ALL
), lives AS (
  SELECT order_number, min(run_at) AS seen_at, min(run_at) FILTER (NOT is_open) AS closed_at,
    arg_min(row_count, run_at) FILTER (NOT is_open) AS frozen_rows
  FROM states
  GROUP BY ALL
)
SELECT run_at::DATE AS run_date,
  count(*) FILTER (seen_at = run_at) AS new_orders,
  count(*) FILTER (closed_at = run_at) AS closed_orders,
  count(seen_at) FILTER (closed_at IS NULL OR closed_at > run_at) AS open_orders,
  coalesce(sum(CASE WHEN closed_at <= run_at THEN frozen_rows ELSE row_count END), 0)::BIGINT
    AS fact_rows
FROM runs
LEFT JOIN states USING (run_at)
LEFT JOIN lives USING (order_number)
GROUP BY run_at
