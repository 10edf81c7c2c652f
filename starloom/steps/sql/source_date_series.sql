-- The days over which orders were entered.
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
FROM (SELECT min(entered_at)::DATE, max(entered_at)::DATE FROM order_headers) s(first_day, last_day)
