-- The orders target after the run's incremental load since 2026-06-29 02:28:47.
WITH delta AS (
  SELECT *, '2026-06-30-02-03-17' AS row_extract_dttm, '2026-06-30-02-00-05' AS batch_exec_date
  FROM src_orders WHERE order_date >= TIMESTAMP '2026-06-29 02:28:47'
)
SELECT t.* FROM tgt_orders t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.order_id = t.order_id)
UNION ALL SELECT * FROM delta
