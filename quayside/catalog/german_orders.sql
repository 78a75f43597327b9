-- German orders with customer, date and freight.
SELECT order_id, customer_code, order_date, freight FROM src_orders WHERE ship_country = 'DE'
