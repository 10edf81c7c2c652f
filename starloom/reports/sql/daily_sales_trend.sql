-- Each day of a category against its sales of the year before.
WITH daily AS (
  SELECT category, order_date, sum(quantity * usd_amount::DECIMAL(28, 2)) AS amount
  FROM order_lines JOIN order_headers USING (order_number) LEFT JOIN products ON id = product_id
  WHERE order_date IS NOT NULL
  GROUP BY ALL
), days(category, sales_date) AS (
  SELECT category,
    unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
  FROM (SELECT DISTINCT category, year(order_date) AS y FROM daily)
)
SELECT d.category, sales_date,
  coalesce(sum(amount) FILTER (order_date = sales_date), 0) AS usd_amount,
  coalesce(sum(amount) FILTER (order_date > sales_date - 7), 0) AS trailing_7d_usd,
  coalesce(sum(amount) FILTER (year(order_date) = year(sales_date)), 0) AS year_to_date_usd,
  coalesce(sum(amount) FILTER (order_date = sales_date - 364), 0) AS prior_year_usd
FROM days d
LEFT JOIN daily s ON s.category IS NOT DISTINCT FROM d.category
  AND order_date BETWEEN sales_date - 366 AND sales_date
GROUP BY 1, 2
