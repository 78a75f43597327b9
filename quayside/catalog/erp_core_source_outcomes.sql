-- One Success outcome per erp_core config table in batch 2026-06-30-02-00-05.
SELECT DISTINCT source_name, table_name, 'Success' AS status, '2026-06-30-02-00-05' AS exec_date,
       '2026-06-30-02-00-05' AS last_success_exec_date
FROM control_config WHERE source_name = 'erp_core'
