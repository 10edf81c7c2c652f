-- Totals per product of all lines.
SELECT product_id, name, category, count(*) AS line_count,
  count(DISTINCT order_number) AS order_count,
  coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
  coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS total_usd_amount
FROM order_lines LEFT JOIN products ON id = product_id
GROUP BY 1, 2, 3
