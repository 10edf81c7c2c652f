-- Counts per value of every column, summed up per column.
WITH cells AS (
  SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'order_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'order_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'invoices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
  count(DISTINCT value) AS distinct_values, max(copies) AS top_value_rows
FROM counted
GROUP BY ALL
