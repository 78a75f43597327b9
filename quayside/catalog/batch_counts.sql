-- Rows and distinct orders of each landed batch.
SELECT batch_exec_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM landed_orders GROUP BY batch_exec_date
