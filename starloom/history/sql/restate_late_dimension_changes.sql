-- Orders whose booked change differs from the true one in segment or city.
WITH candidates AS (
  SELECT o.order_number, c.*, c.entered_at <= o.entered_at AS was_known
  FROM order_headers o
  JOIN customer_changes c ON c.customer_id = o.customer_id AND c.changed_at <= o.order_date
), truth AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, change_id DESC) = 1
), booked AS (
  SELECT * FROM candidates
  WHERE was_known
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.order_number, t.customer_id, b.segment AS booked_segment, b.city AS booked_city,
  t.segment AS true_segment, t.city AS true_city
FROM truth t
LEFT JOIN booked b ON b.order_number = t.order_number
WHERE b.segment IS DISTINCT FROM t.segment OR b.city IS DISTINCT FROM t.city
