-- Source orders with the run's extract time and batch id.
SELECT *, '2026-06-30-02-03-17' AS row_extract_dttm, '2026-06-30-02-00-05' AS batch_exec_date FROM src_orders
