-- The target after a merge on customer_code || ship_via with NULL parts as empty strings.
WITH stage AS (SELECT * FROM landed_orders WHERE batch_exec_date = '2026-06-29-02-28-47')
SELECT t.* FROM tgt_orders t
WHERE NOT EXISTS (
  SELECT 1 FROM stage s
  WHERE coalesce(s.customer_code, '') || coalesce(CAST(s.ship_via AS VARCHAR), '')
      = coalesce(t.customer_code, '') || coalesce(CAST(t.ship_via AS VARCHAR), ''))
UNION ALL SELECT * FROM stage
