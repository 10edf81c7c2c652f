-- Changes with a known operation.
SELECT change_id, order_number, op FROM order_changes WHERE op IN ('update', 'delete')
