-- The order_details target after the run's full load.
SELECT *, '2026-06-30-02-03-17' AS row_extract_dttm, '2026-06-30-02-00-05' AS batch_exec_date FROM src_order_details
