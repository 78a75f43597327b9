-- Failed tables of each source's latest batch, with that batch id and the table's watermark.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest FROM run_log GROUP BY source_name
), failed AS (
  SELECT DISTINCT r.source_name, r.table_name, r.exec_date
  FROM run_log r JOIN latest l ON r.source_name = l.source_name AND r.exec_date = l.latest
  WHERE r.status = 'Failed'
)
SELECT f.source_name, f.table_name, f.exec_date,
       coalesce((SELECT max(last_success_exec_date) FROM run_log r
                 WHERE r.source_name = f.source_name AND r.table_name = f.table_name), '-1') AS last_success_exec_date
FROM failed f
