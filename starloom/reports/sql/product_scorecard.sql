-- Every product with its line totals and its current reviews.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), ratings AS (
  SELECT product_id, count(*) AS n, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
  FROM latest
  GROUP BY 1
), sales AS (
  SELECT product_id, sum(quantity) FILTER (quantity > 0) AS sold,
    -sum(quantity) FILTER (quantity < 0) AS returned,
    sum(quantity * usd_amount::DECIMAL(28, 2)) AS amount
  FROM order_lines
  GROUP BY 1
)
SELECT p.id AS product_id, coalesce(sold, 0)::BIGINT AS units_sold,
  coalesce(returned, 0)::BIGINT AS units_returned, coalesce(amount, 0) AS net_usd_amount,
  coalesce(returned, 0) / sold AS return_rate, coalesce(r.n, 0) AS review_count, mean_rating
FROM products p
LEFT JOIN sales s ON s.product_id = p.id
LEFT JOIN ratings r ON r.product_id = p.id
