-- Landed rows that cannot be merged or watermarked, with the first reason.
WITH r AS (
  SELECT *, CASE
    WHEN order_date IS NULL THEN 'null_order_date'
    WHEN NOT (regexp_full_match(batch_exec_date, '[0-9]{4}(-[0-9]{2}){5}')
              AND try_strptime(batch_exec_date, '%Y-%m-%d-%H-%M-%S') IS NOT NULL) IS TRUE THEN 'bad_batch_id'
    WHEN NOT (regexp_full_match(row_extract_dttm, '[0-9]{4}(-[0-9]{2}){5}')
              AND try_strptime(row_extract_dttm, '%Y-%m-%d-%H-%M-%S') IS NOT NULL) IS TRUE THEN 'bad_extract_time'
  END AS reason FROM landed_orders
)
SELECT * FROM r WHERE reason IS NOT NULL
