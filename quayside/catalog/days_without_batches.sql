-- Days between each source's first and last logged batch on which it ran no batch.
WITH days AS (
  SELECT DISTINCT source_name, CAST(try_strptime(exec_date, '%Y-%m-%d-%H-%M-%S') AS DATE) AS day
  FROM run_log WHERE regexp_full_match(exec_date, '[0-9]{4}(-[0-9]{2}){5}')
), good AS (SELECT * FROM days WHERE day IS NOT NULL),
cal AS (
  SELECT source_name, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM good GROUP BY source_name
)
SELECT c.source_name, c.day AS missing_day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.source_name = c.source_name AND g.day = c.day)
