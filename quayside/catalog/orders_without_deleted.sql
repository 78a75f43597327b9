SELECT * FROM tgt_orders WHERE order_id IN (SELECT order_id FROM src_orders)
