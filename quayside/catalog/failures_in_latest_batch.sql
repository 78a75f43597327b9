-- Failure rows (repeats counted) in each source's latest batch.
WITH latest AS (
  SELECT source_name, max(exec_date) AS latest_exec_date FROM run_log GROUP BY source_name
)
SELECT l.source_name, l.latest_exec_date,
       CAST(count(*) FILTER (WHERE r.status = 'Failed') AS BIGINT) AS failed_count
FROM latest l
JOIN run_log r ON r.source_name = l.source_name AND r.exec_date = l.latest_exec_date
GROUP BY l.source_name, l.latest_exec_date
