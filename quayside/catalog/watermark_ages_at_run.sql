-- Days from each configured table's watermark to 2026-06-30 02:00:05; NULL when not a batch id.
WITH marks AS (
  SELECT p.source_name, p.table_name, coalesce(max(r.last_success_exec_date), '-1') AS watermark
  FROM (SELECT DISTINCT source_name, table_name FROM control_config) p
  LEFT JOIN run_log r ON r.source_name = p.source_name AND r.table_name = p.table_name
  GROUP BY p.source_name, p.table_name
)
SELECT source_name, table_name, watermark,
       CAST(epoch_us(TIMESTAMP '2026-06-30 02:00:05')
            - epoch_us(CASE WHEN regexp_full_match(watermark, '[0-9]{4}(-[0-9]{2}){5}')
                            THEN try_strptime(watermark, '%Y-%m-%d-%H-%M-%S') END) AS DOUBLE) / 86400e6 AS lag_days
FROM marks
