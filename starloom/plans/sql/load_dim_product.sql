-- Each product with the load that first saw it.
SELECT id, name, category,
  CASE WHEN entered_at <= TIMESTAMP '2022-08-11 07:00' THEN 1 ELSE 2 END AS load_no
FROM products
