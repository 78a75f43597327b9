-- Source against target per order over the twelve source columns, NULL equal to NULL.
WITH t AS (
  SELECT order_id, customer_code, employee_id, order_date, required_date, shipped_date, ship_via,
         freight, ship_name, ship_city, ship_postal_code, ship_country
  FROM tgt_orders
), tc AS (SELECT order_id, count(*) AS target_rows FROM t GROUP BY order_id),
td AS (SELECT DISTINCT * FROM t),
tv AS (SELECT order_id, count(*) AS variants FROM td GROUP BY order_id),
keys AS (SELECT order_id FROM src_orders UNION SELECT order_id FROM tc)
SELECT k.order_id,
  CASE WHEN tc.order_id IS NULL THEN 'source_only'
       WHEN NOT EXISTS (SELECT 1 FROM src_orders s WHERE s.order_id = k.order_id) THEN 'target_only'
       WHEN tv.variants = 1 AND EXISTS (
         SELECT 1 FROM td JOIN src_orders s ON s.order_id = td.order_id
         WHERE td.order_id = k.order_id
           AND s.customer_code IS NOT DISTINCT FROM td.customer_code
           AND s.employee_id IS NOT DISTINCT FROM td.employee_id
           AND s.order_date IS NOT DISTINCT FROM td.order_date
           AND s.required_date IS NOT DISTINCT FROM td.required_date
           AND s.shipped_date IS NOT DISTINCT FROM td.shipped_date
           AND s.ship_via IS NOT DISTINCT FROM td.ship_via
           AND s.freight IS NOT DISTINCT FROM td.freight
           AND s.ship_name IS NOT DISTINCT FROM td.ship_name
           AND s.ship_city IS NOT DISTINCT FROM td.ship_city
           AND s.ship_postal_code IS NOT DISTINCT FROM td.ship_postal_code
           AND s.ship_country IS NOT DISTINCT FROM td.ship_country) THEN 'same'
       ELSE 'changed' END AS status,
  CAST(coalesce(tc.target_rows, 0) AS BIGINT) AS target_rows
FROM keys k LEFT JOIN tc ON tc.order_id = k.order_id LEFT JOIN tv ON tv.order_id = k.order_id
