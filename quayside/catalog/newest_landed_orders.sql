-- Newest landed row per order: greatest batch id, then extract time; exact repeats once.
SELECT DISTINCT l.* FROM landed_orders l
WHERE NOT EXISTS (
  SELECT 1 FROM landed_orders o WHERE o.order_id = l.order_id
    AND (o.batch_exec_date > l.batch_exec_date
         OR (o.batch_exec_date = l.batch_exec_date AND o.row_extract_dttm > l.row_extract_dttm)))
