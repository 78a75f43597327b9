-- Profile of each landed batch.
WITH d AS (SELECT batch_exec_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM landed_orders) GROUP BY 1)
SELECT l.batch_exec_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT row_extract_dttm) AS landings, count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_dates,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM landed_orders l JOIN d ON d.batch_exec_date = l.batch_exec_date
GROUP BY l.batch_exec_date
