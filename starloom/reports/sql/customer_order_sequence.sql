-- One plain window over each customer's orders.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
)
SELECT order_number, customer_id, order_date, row_number() OVER w AS order_no,
  (order_date - lag(order_date) OVER w)::INT AS days_since_previous,
  value AS usd_amount, sum(value) OVER w AS lifetime_usd
FROM valued
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_number)
