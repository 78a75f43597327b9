-- Orders at or after 2026-06-01 02:12:43 shifted back three days.
SELECT * FROM src_orders WHERE order_date >= TIMESTAMP '2026-05-29 02:12:43'
