-- Orders changed since the last success 2026-06-29 02:28:47.
SELECT * FROM src_orders WHERE order_date >= TIMESTAMP '2026-06-29 02:28:47'
