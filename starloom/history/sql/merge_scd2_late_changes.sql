-- The history of all changes against the history of the early ones.
WITH effective AS (
  SELECT * FROM customer_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM effective
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR segment IS DISTINCT FROM lag(segment) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w
), versions AS (
  SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
    name, segment, city
  FROM starts
), early_effective AS (
  SELECT * FROM customer_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    AND entered_at <= TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), early_starts AS (
  SELECT * FROM early_effective
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR segment IS DISTINCT FROM lag(segment) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w
), early_versions AS (
  SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
    name, segment, city
  FROM early_starts
)
SELECT v.*,
  CASE
    WHEN e.customer_id IS NULL THEN 'inserted'
    WHEN (v.valid_to, v.name, v.segment, v.city)
      IS DISTINCT FROM (e.valid_to, e.name, e.segment, e.city) THEN 'updated'
    ELSE 'unchanged'
  END AS outcome
FROM versions v
LEFT JOIN early_versions e ON e.customer_id = v.customer_id AND e.valid_from = v.valid_from
UNION ALL
SELECT *, 'removed' FROM early_versions ANTI JOIN versions USING (customer_id, valid_from)
