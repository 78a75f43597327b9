WITH last_landing AS (
    SELECT batch_exec_date, max(row_extract_dttm) AS row_extract_dttm FROM landed_orders GROUP BY batch_exec_date
), ranked AS (
    SELECT *, row(customer_code, employee_id, order_date, required_date, shipped_date, ship_via, freight, ship_name, ship_city, ship_postal_code, ship_country) AS state,
        row_number() OVER (PARTITION BY order_id, batch_exec_date ORDER BY customer_code DESC NULLS LAST, employee_id DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, ship_via DESC NULLS LAST, freight DESC NULLS LAST, ship_name DESC NULLS LAST, ship_city DESC NULLS LAST, ship_postal_code DESC NULLS LAST, ship_country DESC NULLS LAST) AS place
    FROM landed_orders SEMI JOIN last_landing USING (batch_exec_date, row_extract_dttm)
), followed AS (
    SELECT *, row_number() OVER in_order AS number, lag(state) OVER in_order AS state_before
    FROM ranked WHERE place = 1 WINDOW in_order AS (PARTITION BY order_id ORDER BY batch_exec_date)
), versions AS (
    SELECT *, lead(batch_exec_date) OVER (PARTITION BY order_id ORDER BY batch_exec_date) AS valid_to
    FROM followed WHERE number = 1 OR state IS DISTINCT FROM state_before
)
SELECT order_id, customer_code, employee_id, order_date, required_date, shipped_date, ship_via, freight, ship_name, ship_city, ship_postal_code, ship_country, batch_exec_date AS valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
