-- The first five products of each month and category.
WITH monthly AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id, name,
    coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS amount
  FROM order_lines JOIN order_headers USING (order_number) JOIN products ON id = product_id
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
SELECT order_month, category,
  (row_number() OVER (PARTITION BY order_month, category ORDER BY amount DESC, product_id))::INT
    AS sales_rank,
  product_id, name, amount AS usd_amount
FROM monthly
QUALIFY sales_rank <= 5
