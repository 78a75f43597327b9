-- Run-log rows with batch ids read as timestamps; NULL for '-1' and malformed values.
SELECT *,
  CASE WHEN regexp_full_match(exec_date, '[0-9]{4}(-[0-9]{2}){5}')
       THEN try_strptime(exec_date, '%Y-%m-%d-%H-%M-%S') END AS exec_ts,
  CASE WHEN regexp_full_match(last_success_exec_date, '[0-9]{4}(-[0-9]{2}){5}')
       THEN try_strptime(last_success_exec_date, '%Y-%m-%d-%H-%M-%S') END AS last_success_ts
FROM run_log
