-- For each order, the rows of the last batch holding it, from that batch's last landing.
WITH last_landing AS (
  SELECT l.* FROM landed_orders l
  WHERE l.row_extract_dttm = (SELECT max(row_extract_dttm) FROM landed_orders x WHERE x.batch_exec_date = l.batch_exec_date)
)
SELECT a.* FROM last_landing a
WHERE NOT EXISTS (SELECT 1 FROM last_landing b WHERE b.order_id = a.order_id AND b.batch_exec_date > a.batch_exec_date)
