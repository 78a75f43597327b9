-- Order lines whose order is gone from the source.
SELECT d.* FROM src_order_details d
WHERE NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.order_id = d.order_id)
