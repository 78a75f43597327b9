-- Tables each configured source loads: the failed ones of a failed latest batch, else all configured.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest FROM run_log GROUP BY source_name
), failed_rows AS (
  SELECT DISTINCT r.source_name, r.table_name
  FROM run_log r JOIN latest l ON r.source_name = l.source_name AND r.exec_date = l.latest
  WHERE r.status = 'Failed'
), sources AS (
  SELECT DISTINCT source_name FROM control_config
)
SELECT f.source_name, f.table_name
FROM failed_rows f JOIN sources s ON s.source_name = f.source_name
UNION
SELECT DISTINCT c.source_name, c.table_name
FROM control_config c
WHERE NOT EXISTS (SELECT 1 FROM failed_rows f WHERE f.source_name = c.source_name)
