-- Every product version with its key now and in the history of the early changes.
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
), early_effective AS (
  SELECT * FROM product_changes
  WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
    AND entered_at <= TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), early_starts AS (
  SELECT * FROM early_effective
  WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR category IS DISTINCT FROM lag(category) OVER w
    OR list_price IS DISTINCT FROM lag(list_price) OVER w
), early_versions AS (
  SELECT product_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to,
    name, category, list_price
  FROM early_starts
)
SELECT v.product_id, v.valid_from, v.name, v.category, v.list_price,
  left(sha256(v.product_id || '@' || v.valid_from), 32) AS product_key,
  e.product_id IS NOT NULL AS in_first_load,
  left(sha256(e.product_id || '@' || e.valid_from), 32) AS first_load_key
FROM versions v
LEFT JOIN early_versions e ON e.product_id = v.product_id AND e.valid_from = v.valid_from
