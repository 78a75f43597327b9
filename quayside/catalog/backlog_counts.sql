-- Rows read, rejected, dropped and written by each landed batch that the restored orders target lacked.
WITH due AS (
  SELECT * FROM landed_orders l WHERE batch_exec_date > '2026-05-31-02-02-30'
    AND row_extract_dttm = (SELECT max(row_extract_dttm) FROM landed_orders m WHERE m.batch_exec_date = l.batch_exec_date)
), written AS (
  SELECT DISTINCT * FROM due WHERE order_date IS NOT NULL
), totals AS (
  SELECT batch_exec_date, count(*) AS rows_read, count(*) FILTER (order_date IS NULL) AS rows_rejected FROM due GROUP BY 1
), per_order AS (
  SELECT batch_exec_date, order_id, count(*) AS n, lag(count(*)) OVER (PARTITION BY order_id ORDER BY batch_exec_date) AS earlier FROM written GROUP BY 1, 2
), held AS (
  SELECT order_id, count(*) AS n FROM tgt_orders GROUP BY 1
), changes AS (
  SELECT p.batch_exec_date, sum(p.n) AS written, count(*) FILTER (coalesce(p.earlier, h.n) IS NULL) AS inserted,
         count(*) FILTER (coalesce(p.earlier, h.n) IS NOT NULL) AS updated, sum(p.n - coalesce(p.earlier, h.n, 0)) AS growth
  FROM per_order p LEFT JOIN held h ON p.order_id = h.order_id GROUP BY 1
)
SELECT t.batch_exec_date, rows_read, rows_rejected, rows_read - rows_rejected - coalesce(written, 0) AS rows_repeated, coalesce(written, 0) AS rows_written,
       coalesce(inserted, 0) AS orders_inserted, coalesce(updated, 0) AS orders_updated,
       (SELECT count(*) FROM tgt_orders) + coalesce(sum(growth) OVER (ORDER BY t.batch_exec_date), 0) AS rows_in_target
FROM totals t LEFT JOIN changes c ON t.batch_exec_date = c.batch_exec_date
