-- Orders with the INT columns written as strings.
SELECT order_id, customer_code, CAST(employee_id AS VARCHAR) AS employee_id, order_date, required_date,
       shipped_date, CAST(ship_via AS VARCHAR) AS ship_via, freight, ship_name, ship_city,
       ship_postal_code, ship_country
FROM src_orders
