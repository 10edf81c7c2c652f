-- Days from order date to entry.
SELECT order_number,
  coalesce(entered_at::DATE - order_date, 0)::INT AS lag_days,
  date_sub('day', order_date::TIMESTAMP, entered_at)::INT AS whole_days
FROM order_headers
