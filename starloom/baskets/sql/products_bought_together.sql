-- Pair counts from a plain self-join of the baskets.
WITH members AS (
  SELECT DISTINCT order_number, product_id FROM order_lines
  WHERE order_number IS NOT NULL AND product_id IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
  a.orders AS orders_a, b.orders AS orders_b,
  count(*) * (SELECT count(DISTINCT order_number) FROM members) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_number = b.order_number AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3
