-- Every row and column of the orders source.
SELECT * FROM src_orders
