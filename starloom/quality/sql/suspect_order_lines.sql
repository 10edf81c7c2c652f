-- Lines with fifty times their product's median quantity, or with a price of zero.
WITH usual AS (
  SELECT product_id, quantile_disc(quantity, 0.5) AS usual_quantity
  FROM order_lines
  WHERE quantity > 0
  GROUP BY 1
)
SELECT order_number, product_id, quantity, usd_amount, usual_quantity,
  CASE
    WHEN abs(quantity::BIGINT) >= 50 * usual_quantity::BIGINT THEN 'large_quantity'
    WHEN usd_amount = 0 THEN 'zero_price'
  END AS reason
FROM order_lines LEFT JOIN usual USING (product_id)
WHERE reason IS NOT NULL
