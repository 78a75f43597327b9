-- Per order, the distinct rows of target and landing with the greatest (batch id, extract time).
WITH allrows AS (SELECT * FROM tgt_orders UNION ALL SELECT * FROM landed_orders)
SELECT DISTINCT a.* FROM allrows a
WHERE NOT EXISTS (
  SELECT 1 FROM allrows o WHERE o.order_id = a.order_id
    AND (o.batch_exec_date > a.batch_exec_date
         OR (o.batch_exec_date = a.batch_exec_date AND o.row_extract_dttm > a.row_extract_dttm)))
