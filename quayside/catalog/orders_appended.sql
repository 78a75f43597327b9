-- The target with the last landed batch appended.
SELECT * FROM tgt_orders UNION ALL SELECT * FROM landed_orders WHERE batch_exec_date = '2026-06-29-02-28-47'
