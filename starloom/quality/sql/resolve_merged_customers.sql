-- Each account's chain of merges, walked until it ends or meets itself.
WITH RECURSIVE links AS (
  SELECT customer_id, arg_max(merged_into, change_id) AS link
  FROM customer_changes
  WHERE merged_into IS NOT NULL
  GROUP BY ALL
), walks(customer_id, path, has_looped) AS (
  SELECT DISTINCT customer_id, [customer_id], false
  FROM customer_changes
  WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT w.customer_id, list_append(w.path, l.link), list_contains(w.path, l.link)
  FROM walks w JOIN links l ON l.customer_id = w.path[-1]
  WHERE NOT w.has_looped
)
SELECT customer_id,
  CASE
    WHEN has_looped THEN list_min(path[list_position(path, path[-1]):])
    ELSE path[-1]
  END AS surviving_id,
  CASE WHEN NOT has_looped THEN len(path) - 1 END::INT AS hops,
  CASE WHEN has_looped THEN 'cycle' WHEN len(path) = 1 THEN 'active' ELSE 'merged' END AS status
FROM walks
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY len(path) DESC) = 1
