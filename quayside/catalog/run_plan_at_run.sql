-- The plan of the run at 2026-06-30 02:00:05 with retry on: tables, batch id, status, config id, watermark.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest FROM run_log GROUP BY source_name
), failed_rows AS (
  SELECT DISTINCT r.source_name, r.table_name
  FROM run_log r JOIN latest l ON r.source_name = l.source_name AND r.exec_date = l.latest
  WHERE r.status = 'Failed'
), sources AS (
  SELECT s.source_name,
         EXISTS (SELECT 1 FROM failed_rows f WHERE f.source_name = s.source_name) AS failed,
         l.latest
  FROM (SELECT DISTINCT source_name FROM control_config) s
  LEFT JOIN latest l ON l.source_name = s.source_name
), tables AS (
  SELECT s.source_name, f.table_name, s.latest AS exec_date, 'FAILED' AS previous_status
  FROM sources s JOIN failed_rows f ON f.source_name = s.source_name WHERE s.failed
  UNION ALL
  SELECT DISTINCT s.source_name, c.table_name, '2026-06-30-02-00-05', 'SUCCESS'
  FROM sources s JOIN control_config c ON c.source_name = s.source_name WHERE NOT s.failed
)
SELECT t.source_name, t.table_name, t.exec_date, t.previous_status,
       (SELECT min(id) FROM control_config c WHERE c.source_name = t.source_name AND c.table_name = t.table_name) AS config_id,
       coalesce((SELECT max(last_success_exec_date) FROM run_log r
                 WHERE r.source_name = t.source_name AND r.table_name = t.table_name), '-1') AS watermark
FROM tables t
