-- All ids that each id reaches through shared names and merges.
WITH RECURSIVE names AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(name), '[^\p{L}\p{N}]+', ' ', 'g')) AS name
  FROM customers
  WHERE id IS NOT NULL
), merges AS (
  SELECT customer_id, merged_into FROM customer_changes
  WHERE customer_id IN (SELECT id FROM names) AND merged_into IN (SELECT id FROM names)
), links(a, b) AS (
  SELECT x.id, y.id FROM names x JOIN names y ON x.name = y.name AND x.name <> ''
  UNION SELECT customer_id, merged_into FROM merges
  UNION SELECT merged_into, customer_id FROM merges
), reach(customer_id, other) AS (
  SELECT id, id FROM names
  UNION
  SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
