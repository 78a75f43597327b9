-- The target after deleting rows whose customer_code and ship_via each occur in the stage.
WITH stage AS (SELECT * FROM landed_orders WHERE batch_exec_date = '2026-06-29-02-28-47')
SELECT t.* FROM tgt_orders t
WHERE NOT (EXISTS (SELECT 1 FROM stage s WHERE s.customer_code = t.customer_code)
           AND EXISTS (SELECT 1 FROM stage s WHERE s.ship_via = t.ship_via))
UNION ALL SELECT * FROM stage
