-- Log rows whose batch id, or stored watermark other than '-1', is not a real yyyy-MM-dd-HH-mm-ss time.
WITH checked AS (
  SELECT *,
    (regexp_full_match(exec_date, '[0-9]{4}(-[0-9]{2}){5}')
       AND try_strptime(exec_date, '%Y-%m-%d-%H-%M-%S') IS NOT NULL) IS TRUE AS exec_ok,
    (last_success_exec_date = '-1'
       OR (regexp_full_match(last_success_exec_date, '[0-9]{4}(-[0-9]{2}){5}')
           AND try_strptime(last_success_exec_date, '%Y-%m-%d-%H-%M-%S') IS NOT NULL)) IS TRUE AS mark_ok
  FROM run_log
)
SELECT source_name, table_name, status, exec_date, last_success_exec_date,
       CASE WHEN NOT exec_ok AND NOT mark_ok THEN 'both'
            WHEN NOT exec_ok THEN 'exec_date' ELSE 'last_success_exec_date' END AS bad_column
FROM checked WHERE NOT exec_ok OR NOT mark_ok
