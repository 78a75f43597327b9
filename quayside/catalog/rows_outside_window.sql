-- Landed rows whose order_date is outside [previous batch id, own batch id).
WITH b AS (SELECT DISTINCT batch_exec_date FROM landed_orders),
w AS (
  SELECT batch_exec_date,
         strptime(lag(batch_exec_date) OVER (ORDER BY batch_exec_date), '%Y-%m-%d-%H-%M-%S') AS ws,
         strptime(batch_exec_date, '%Y-%m-%d-%H-%M-%S') AS we
  FROM b
)
SELECT l.*, CASE WHEN w.ws IS NOT NULL AND l.order_date < w.ws THEN 'before_window' ELSE 'after_window' END AS issue
FROM landed_orders l JOIN w USING (batch_exec_date)
WHERE l.order_date IS NOT NULL AND ((w.ws IS NOT NULL AND l.order_date < w.ws) OR l.order_date >= w.we)
