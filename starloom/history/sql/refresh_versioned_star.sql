-- Sales per order and product, with both versions valid on the order date.
WITH customer_effective AS (
  SELECT * FROM customer_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), customer_starts AS (
  SELECT * FROM customer_effective
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR segment IS DISTINCT FROM lag(segment) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w
), customer_versions AS (
  SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
    name, segment, city
  FROM customer_starts
), product_effective AS (
  SELECT * FROM product_changes
  WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), product_starts AS (
  SELECT * FROM product_effective
  WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR category IS DISTINCT FROM lag(category) OVER w
    OR list_price IS DISTINCT FROM lag(list_price) OVER w
), product_versions AS (
  SELECT product_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to,
    name, category, list_price
  FROM product_starts
), sales AS (
  SELECT order_number, product_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(quantity * usd_amount::DECIMAL(28, 2)), 0) AS total_usd_amount
  FROM order_lines
  GROUP BY ALL
)
SELECT o.order_number, s.product_id, strftime(o.order_date, '%Y%m%d')::INT AS order_date_id,
  o.customer_id,
  left(sha256(c.customer_id || '@' || c.valid_from), 32) AS customer_key,
  c.valid_from AS customer_valid_from,
  left(sha256(p.product_id || '@' || p.valid_from), 32) AS product_key,
  p.valid_from AS product_valid_from,
  s.total_quantity, s.total_usd_amount
FROM sales s
JOIN order_headers o ON o.order_number = s.order_number
LEFT JOIN customer_versions c ON c.customer_id = o.customer_id
  AND c.valid_from <= o.order_date AND o.order_date < coalesce(c.valid_to, 'infinity')
LEFT JOIN product_versions p ON p.product_id = s.product_id
  AND p.valid_from <= o.order_date AND o.order_date < coalesce(p.valid_to, 'infinity')
