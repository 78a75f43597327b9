-- Orders held by two or more rows of one landing.
WITH d AS (
  SELECT batch_exec_date, row_extract_dttm, order_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM landed_orders) GROUP BY 1, 2, 3
)
SELECT l.batch_exec_date, l.row_extract_dttm, l.order_id, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows
FROM landed_orders l
JOIN d USING (batch_exec_date, row_extract_dttm, order_id)
GROUP BY 1, 2, 3 HAVING count(*) >= 2
