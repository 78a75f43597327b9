-- Orders held by more than one target row, with distinct rows and first/last batch.
WITH d AS (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tgt_orders) GROUP BY order_id)
SELECT t.order_id, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       min(batch_exec_date) AS first_batch, max(batch_exec_date) AS last_batch
FROM tgt_orders t JOIN d USING (order_id)
GROUP BY t.order_id HAVING count(*) > 1
