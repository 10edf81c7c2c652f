-- Active customers and sales per cohort and month since its start.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), placed AS (
  SELECT *,
    date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
  FROM valued
  WHERE customer_id IS NOT NULL AND order_date <> DATE '1970-01-01'
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
  sum(value) AS usd_amount
FROM placed JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
