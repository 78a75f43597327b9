-- Logged (source, table) pairs with no config row, and their last batch id.
SELECT source_name, table_name, max(exec_date) AS last_exec_date
FROM run_log r
WHERE NOT EXISTS (SELECT 1 FROM control_config c
                  WHERE c.source_name = r.source_name AND c.table_name = r.table_name)
GROUP BY source_name, table_name
