-- Consecutive failed batches (a Failed row and no Success row) ending at each table's latest batch.
WITH batches AS (
  SELECT source_name, table_name, exec_date,
         bool_or(status = 'Failed') AND NOT bool_or(status = 'Success') AS failed
  FROM run_log GROUP BY source_name, table_name, exec_date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, table_name ORDER BY exec_date DESC) AS rn
  FROM batches
), first_ok AS (
  SELECT source_name, table_name, min(rn) AS ok_rn FROM ranked WHERE NOT failed
  GROUP BY source_name, table_name
)
SELECT r.source_name, r.table_name, count(*) AS streak, max(r.exec_date) AS last_batch,
       min(r.exec_date) AS since_batch
FROM ranked r
LEFT JOIN first_ok o ON o.source_name = r.source_name AND o.table_name = r.table_name
WHERE o.ok_rn IS NULL OR r.rn < o.ok_rn
GROUP BY r.source_name, r.table_name
