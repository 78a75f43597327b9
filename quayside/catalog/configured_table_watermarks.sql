-- Greatest last-success batch id of every configured table, or '-1'.
SELECT p.source_name, p.table_name, coalesce(max(r.last_success_exec_date), '-1') AS watermark
FROM (SELECT DISTINCT source_name, table_name FROM control_config) p
LEFT JOIN run_log r ON r.source_name = p.source_name AND r.table_name = p.table_name
GROUP BY p.source_name, p.table_name
