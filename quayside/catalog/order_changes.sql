-- Each order's landing per batch as insert (its first batch) or update.
SELECT DISTINCT l.order_id, l.batch_exec_date,
  CASE WHEN EXISTS (SELECT 1 FROM landed_orders o WHERE o.order_id = l.order_id
                    AND o.batch_exec_date < l.batch_exec_date) THEN 'update' ELSE 'insert' END AS change_type
FROM landed_orders l
