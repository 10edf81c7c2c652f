-- Products with positive sales, classed by the share of sales that the better ones make.
WITH sales AS (
  SELECT product_id, sum(quantity * usd_amount::DECIMAL(28, 2)) AS amount
  FROM order_lines
  WHERE product_id IS NOT NULL
  GROUP BY 1
  HAVING amount > 0
), ranked AS (
  SELECT *, row_number() OVER best_first AS sales_rank, sum(amount) OVER best_first AS reached,
    sum(amount) OVER () AS overall
  FROM sales
  WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, sales_rank, amount AS usd_amount,
  reached::DOUBLE / overall::DOUBLE AS cumulative_share,
  CASE
    WHEN (reached - amount) * 100 < overall * 80 THEN 'A'
    WHEN (reached - amount) * 100 < overall * 95 THEN 'B'
    ELSE 'C'
  END AS sales_class
FROM ranked
