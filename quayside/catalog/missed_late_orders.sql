-- Orders behind 2026-06-29 02:28:47 (or undated) whose values reached neither target nor landing.
WITH arrived AS (
  SELECT order_id, customer_code, employee_id, order_date, required_date, shipped_date, ship_via,
         freight, ship_name, ship_city, ship_postal_code, ship_country FROM tgt_orders
  UNION ALL
  SELECT order_id, customer_code, employee_id, order_date, required_date, shipped_date, ship_via,
         freight, ship_name, ship_city, ship_postal_code, ship_country FROM landed_orders
)
SELECT s.* FROM src_orders s
WHERE (s.order_date IS NULL OR s.order_date < TIMESTAMP '2026-06-29 02:28:47')
  AND NOT EXISTS (
    SELECT 1 FROM arrived a WHERE a.order_id = s.order_id
      AND s.customer_code IS NOT DISTINCT FROM a.customer_code
      AND s.employee_id IS NOT DISTINCT FROM a.employee_id
      AND s.order_date IS NOT DISTINCT FROM a.order_date
      AND s.required_date IS NOT DISTINCT FROM a.required_date
      AND s.shipped_date IS NOT DISTINCT FROM a.shipped_date
      AND s.ship_via IS NOT DISTINCT FROM a.ship_via
      AND s.freight IS NOT DISTINCT FROM a.freight
      AND s.ship_name IS NOT DISTINCT FROM a.ship_name
      AND s.ship_city IS NOT DISTINCT FROM a.ship_city
      AND s.ship_postal_code IS NOT DISTINCT FROM a.ship_postal_code
      AND s.ship_country IS NOT DISTINCT FROM a.ship_country)
