-- Every landed row of batch 2026-03-19-02-06-41.
SELECT * FROM landed_orders WHERE batch_exec_date = '2026-03-19-02-06-41'
