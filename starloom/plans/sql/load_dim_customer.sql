-- Each customer as the first load to see the id found them.
WITH first_load AS (
  SELECT id, name FROM customers
  WHERE id IS NOT NULL AND entered_at <= TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entered_at DESC, name DESC NULLS LAST) = 1
), later AS (
  SELECT id, name FROM customers
  WHERE id IS NOT NULL AND entered_at > TIMESTAMP '2022-08-11 07:00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entered_at DESC, name DESC NULLS LAST) = 1
)
SELECT * FROM first_load
UNION ALL
SELECT * FROM later ANTI JOIN first_load USING (id)
