-- Each customer's latest name, and what the second batch did to it.
WITH first_batch AS (
  SELECT id, name FROM customers
  WHERE id IS NOT NULL AND entered_at <= TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entered_at DESC, name DESC NULLS LAST) = 1
), second_batch AS (
  SELECT id, name FROM customers
  WHERE id IS NOT NULL AND entered_at > TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entered_at DESC, name DESC NULLS LAST) = 1
)
SELECT coalesce(b.id, a.id) AS id,
  CASE WHEN b.id IS NULL THEN a.name ELSE b.name END AS name,
  CASE
    WHEN a.id IS NULL THEN 'inserted'
    WHEN b.id IS NOT NULL AND a.name IS DISTINCT FROM b.name THEN 'updated'
    ELSE 'unchanged'
  END AS outcome
FROM first_batch a FULL JOIN second_batch b ON a.id = b.id
