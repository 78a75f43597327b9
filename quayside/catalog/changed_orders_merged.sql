-- The restored orders target after merging the orders of a week before its last batch that really changed.
WITH delta AS (
  SELECT * FROM src_orders WHERE order_date >= TIMESTAMP '2026-05-24 02:02:30'
), changed AS (
  SELECT d.* FROM delta d
  WHERE NOT EXISTS (SELECT 1 FROM tgt_orders t WHERE t.order_id = d.order_id)
     OR EXISTS (SELECT 1 FROM tgt_orders t WHERE t.order_id = d.order_id AND (
          t.customer_code IS DISTINCT FROM d.customer_code OR t.employee_id IS DISTINCT FROM d.employee_id
          OR t.order_date IS DISTINCT FROM d.order_date OR t.required_date IS DISTINCT FROM d.required_date
          OR t.shipped_date IS DISTINCT FROM d.shipped_date OR t.ship_via IS DISTINCT FROM d.ship_via
          OR t.freight IS DISTINCT FROM d.freight OR t.ship_name IS DISTINCT FROM d.ship_name
          OR t.ship_city IS DISTINCT FROM d.ship_city OR t.ship_postal_code IS DISTINCT FROM d.ship_postal_code
          OR t.ship_country IS DISTINCT FROM d.ship_country))
)
SELECT * FROM tgt_orders WHERE order_id NOT IN (SELECT order_id FROM changed)
UNION ALL
SELECT *, '2026-06-30-02-03-17', '2026-06-30-02-00-05' FROM changed
