-- Run history per logged table, counting distinct batch ids.
SELECT source_name, table_name,
       count(DISTINCT exec_date) AS batches,
       count(DISTINCT CASE WHEN status = 'Success' THEN exec_date END) AS successes,
       count(DISTINCT CASE WHEN status = 'Failed' THEN exec_date END) AS failures,
       min(exec_date) AS first_batch,
       max(exec_date) AS last_batch,
       max(CASE WHEN status = 'Success' THEN exec_date END) AS last_success
FROM run_log
GROUP BY source_name, table_name
