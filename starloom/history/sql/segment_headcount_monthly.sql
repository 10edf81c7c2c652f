-- Members per segment and month, from every customer's segment at every month end.
WITH effective AS (
  SELECT * FROM customer_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), months(month_start) AS (
  SELECT unnest(generate_series(DATE '2020-12-01', DATE '2023-03-01', INTERVAL 1 MONTH))::DATE
), members AS (
  SELECT month_start, customer_id, segment
  FROM months JOIN effective ON changed_at < month_start + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY changed_at DESC) = 1
), compared AS (
  SELECT month_start, customer_id, segment,
    bool_or(now) AS is_member, bool_or(NOT now) AS was_member
  FROM (
    SELECT *, true AS now FROM members
    UNION ALL
    SELECT (month_start + INTERVAL 1 MONTH)::DATE, customer_id, segment, false FROM members
  )
  GROUP BY ALL
)
SELECT month_start, segment,
  count(*) FILTER (is_member) AS customer_count,
  count(*) FILTER (is_member AND NOT was_member) AS joined_count,
  count(*) FILTER (was_member AND NOT is_member) AS left_count
FROM compared
WHERE month_start BETWEEN DATE '2021-01-01' AND DATE '2023-03-01'
GROUP BY ALL
