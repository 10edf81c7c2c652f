-- Each review's latest delivery.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
)
SELECT id, row_id, product_id, rating, text, meta.lang AS lang, meta.source AS source, posted_at
FROM latest
