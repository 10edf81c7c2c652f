-- Dates as times and times as dates.
SELECT order_number,
  order_date::TIMESTAMP AS ordered_at,
  entered_at::DATE AS entered_on
FROM order_headers
