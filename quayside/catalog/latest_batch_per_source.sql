-- Each source's greatest batch id, compared as strings.
SELECT source_name, max(exec_date) AS latest_exec_date
FROM run_log
GROUP BY source_name
