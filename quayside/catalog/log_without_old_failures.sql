-- Run-log rows except 'Failed' rows of batches before 2026-06-01.
SELECT * FROM run_log
WHERE NOT coalesce(status = 'Failed' AND exec_date < '2026-06-01', false)
