-- Scores from each customer's rank among all customers.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), measures AS (
  SELECT customer_id, (DATE '2023-03-31' - max(order_date))::INT AS recency_days,
    count(*) AS order_count, sum(value) AS usd_amount
  FROM valued
  WHERE customer_id IS NOT NULL AND order_date <= DATE '2023-03-31'
  GROUP BY 1
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY usd_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
