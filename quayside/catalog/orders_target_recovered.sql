-- The restored target brought up to date with the last landings of batches after its own latest batch.
WITH p AS (SELECT max(batch_exec_date) AS point FROM tgt_orders),
newer AS (SELECT l.* FROM landed_orders l, p WHERE l.batch_exec_date > p.point),
last_landing AS (
  SELECT n.* FROM newer n
  WHERE n.row_extract_dttm = (SELECT max(row_extract_dttm) FROM newer x WHERE x.batch_exec_date = n.batch_exec_date)
),
applied AS (
  SELECT a.* FROM last_landing a
  WHERE NOT EXISTS (SELECT 1 FROM last_landing b WHERE b.order_id = a.order_id AND b.batch_exec_date > a.batch_exec_date)
)
SELECT t.* FROM tgt_orders t WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.order_id = t.order_id)
UNION ALL SELECT * FROM applied
