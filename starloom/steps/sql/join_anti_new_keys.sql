-- Orders entered after the first run.
SELECT order_number FROM order_headers WHERE entered_at > TIMESTAMP '2022-08-11 07:00'
