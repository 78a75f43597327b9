-- The rows of the last landed batch (the stage of several merges).
SELECT * FROM landed_orders WHERE batch_exec_date = '2026-06-29-02-28-47'
