-- Batch id and previous status per configured source for the run at 2026-06-30 02:00:05.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest FROM run_log GROUP BY source_name
), failed AS (
  SELECT DISTINCT r.source_name
  FROM run_log r JOIN latest l ON r.source_name = l.source_name AND r.exec_date = l.latest
  WHERE r.status = 'Failed'
)
SELECT s.source_name,
       CASE WHEN f.source_name IS NOT NULL THEN l.latest ELSE '2026-06-30-02-00-05' END AS exec_date,
       CASE WHEN f.source_name IS NOT NULL THEN 'FAILED' ELSE 'SUCCESS' END AS previous_status
FROM (SELECT DISTINCT source_name FROM control_config) s
LEFT JOIN latest l ON l.source_name = s.source_name
LEFT JOIN failed f ON f.source_name = s.source_name
