-- Newest landed row per order among batches up to 2026-04-01-00-00-00.
WITH l AS (SELECT * FROM landed_orders WHERE batch_exec_date <= '2026-04-01-00-00-00')
SELECT DISTINCT a.* FROM l a
WHERE NOT EXISTS (
  SELECT 1 FROM l o WHERE o.order_id = a.order_id
    AND (o.batch_exec_date > a.batch_exec_date
         OR (o.batch_exec_date = a.batch_exec_date AND o.row_extract_dttm > a.row_extract_dttm)))
