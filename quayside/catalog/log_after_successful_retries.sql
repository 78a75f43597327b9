-- The run log after every failed table of each latest batch is recorded as a success.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest FROM run_log GROUP BY source_name
), outcomes AS (
  SELECT DISTINCT r.source_name, r.table_name, r.exec_date
  FROM run_log r JOIN latest l ON r.source_name = l.source_name AND r.exec_date = l.latest
  WHERE r.status = 'Failed'
)
SELECT r.* FROM run_log r
WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.source_name = r.source_name
                  AND o.table_name = r.table_name AND o.exec_date = r.exec_date)
UNION ALL
SELECT source_name, table_name, 'Success', exec_date, exec_date FROM outcomes
