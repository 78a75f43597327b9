-- Orders in the sink's types: strings cut to their lengths, freight rounded half up to cents.
SELECT order_id, left(customer_code, 10) AS customer_code, employee_id, order_date, required_date,
       shipped_date, ship_via,
       CAST(round(CAST(CAST(freight AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS freight,
       left(ship_name, 40) AS ship_name, left(ship_city, 30) AS ship_city,
       left(ship_postal_code, 10) AS ship_postal_code, left(ship_country, 2) AS ship_country
FROM src_orders
