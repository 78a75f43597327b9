-- Configured tables whose watermark is below their source's latest batch id.
WITH marks AS (
  SELECT p.source_name, p.table_name, coalesce(max(r.last_success_exec_date), '-1') AS watermark
  FROM (SELECT DISTINCT source_name, table_name FROM control_config) p
  LEFT JOIN run_log r ON r.source_name = p.source_name AND r.table_name = p.table_name
  GROUP BY p.source_name, p.table_name
), latest AS (
  SELECT source_name, max(exec_date) AS latest_exec_date FROM run_log GROUP BY source_name
)
SELECT m.source_name, m.table_name, m.watermark, l.latest_exec_date
FROM marks m JOIN latest l ON l.source_name = m.source_name
WHERE m.watermark < l.latest_exec_date
