-- The target after replacing every row sharing an order_date with the stage.
WITH stage AS (SELECT * FROM landed_orders WHERE batch_exec_date = '2026-06-29-02-28-47')
SELECT t.* FROM tgt_orders t WHERE NOT EXISTS (SELECT 1 FROM stage s WHERE s.order_date = t.order_date)
UNION ALL SELECT * FROM stage
