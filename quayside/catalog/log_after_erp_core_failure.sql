-- The run log after erp_core's orders, order_details and projects failed in batch 2026-06-30-02-00-05.
WITH outcomes AS (
  SELECT 'erp_core' AS source_name, t AS table_name, '2026-06-30-02-00-05' AS exec_date
  FROM (VALUES ('orders'), ('order_details'), ('projects')) v(t)
)
SELECT r.* FROM run_log r
WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.source_name = r.source_name
                  AND o.table_name = r.table_name AND o.exec_date = r.exec_date)
UNION ALL
SELECT o.source_name, o.table_name, 'Failed', o.exec_date,
       coalesce((SELECT max(last_success_exec_date) FROM run_log r
                 WHERE r.source_name = o.source_name AND r.table_name = o.table_name), '-1')
FROM outcomes o
