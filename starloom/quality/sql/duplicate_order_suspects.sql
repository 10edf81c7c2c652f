-- Orders whose customer, date and sorted lines equal those of an earlier order.
WITH contents AS (
  SELECT order_number, list_sort(list((product_id, quantity, usd_amount)::VARCHAR)) AS lines
  FROM order_lines
  GROUP BY ALL
)
SELECT order_number,
  first_value(order_number) OVER (
    PARTITION BY customer_id, order_date, lines ORDER BY entered_at, order_number
  ) AS original_number,
  customer_id, order_date, len(lines) AS line_count
FROM order_headers JOIN contents USING (order_number)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY order_number <> original_number
