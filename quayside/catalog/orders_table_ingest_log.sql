-- The run log after erp_core orders succeeded in batch 2026-06-30-02-00-05.
SELECT * FROM run_log
WHERE NOT (source_name = 'erp_core' AND table_name = 'orders' AND exec_date = '2026-06-30-02-00-05')
UNION ALL SELECT 'erp_core', 'orders', 'Success', '2026-06-30-02-00-05', '2026-06-30-02-00-05'
