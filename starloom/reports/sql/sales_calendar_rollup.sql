-- A rollup of the dated orders over year, quarter and month.
WITH valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
), dated AS (
  SELECT *, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter_of_year,
    month(order_date)::INT AS month
  FROM valued
  WHERE order_date IS NOT NULL
)
SELECT
  CASE grouping(year, quarter_of_year, month)
    WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
  END AS grain,
  year, quarter_of_year, month, count(*) AS order_count,
  count(DISTINCT customer_id) AS customer_count, sum(value) AS usd_amount,
  coalesce(sum(value) FILTER (isodow(order_date) IN (6, 7)), 0) AS weekend_usd_amount
FROM dated
GROUP BY ROLLUP (year, quarter_of_year, month)
HAVING count(*) > 0
