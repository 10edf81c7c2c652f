-- Yearly sales by the segment on the order date and the latest segment.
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
), valued AS (
  SELECT o.order_number, o.customer_id, o.order_date,
    coalesce(sum(l.quantity * l.usd_amount::DECIMAL(28, 2)), 0) AS value
  FROM order_headers o
  LEFT JOIN order_lines l ON l.order_number = o.order_number
  GROUP BY ALL
)
SELECT year(o.order_date)::INT AS order_year, v.segment AS segment_then, n.segment AS segment_now,
  count(*) AS order_count, sum(o.value) AS usd_amount
FROM valued o
LEFT JOIN versions v ON v.customer_id = o.customer_id
  AND v.valid_from <= o.order_date AND o.order_date < coalesce(v.valid_to, 'infinity')
LEFT JOIN versions n ON n.customer_id = o.customer_id AND n.valid_to IS NULL
WHERE o.order_date IS NOT NULL
GROUP BY ALL
