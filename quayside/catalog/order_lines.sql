-- The current order lines.
SELECT * FROM src_order_details
