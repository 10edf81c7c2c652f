-- Charged amounts against the list price valid on the order date.
WITH effective AS (
  SELECT * FROM product_changes
  WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM effective
  WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR category IS DISTINCT FROM lag(category) OVER w
    OR list_price IS DISTINCT FROM lag(list_price) OVER w
), versions AS (
  SELECT product_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to,
    name, category, list_price
  FROM starts
)
SELECT l.product_id, date_trunc('month', o.order_date)::DATE AS order_month,
  count(*) AS line_count,
  count(*) FILTER (l.usd_amount < v.list_price) AS discounted_lines,
  sum(l.quantity * l.usd_amount::DECIMAL(28, 2)) AS charged_usd,
  sum(l.quantity * v.list_price::DECIMAL(28, 2)) AS list_usd,
  list_usd - charged_usd AS discount_usd
FROM order_lines l
JOIN order_headers o ON o.order_number = l.order_number
JOIN versions v ON v.product_id = l.product_id
  AND v.valid_from <= o.order_date AND o.order_date < coalesce(v.valid_to, 'infinity')
WHERE l.quantity IS NOT NULL AND l.usd_amount IS NOT NULL AND v.list_price IS NOT NULL
GROUP BY 1, 2
