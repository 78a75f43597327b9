-- Days between the first and last landed batch with no landed batch.
WITH days AS (
  SELECT DISTINCT CAST(try_strptime(batch_exec_date, '%Y-%m-%d-%H-%M-%S') AS DATE) AS day
  FROM landed_orders WHERE regexp_full_match(batch_exec_date, '[0-9]{4}(-[0-9]{2}){5}')
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days WHERE day IS NOT NULL
)
SELECT day AS missing_day FROM cal WHERE day NOT IN (SELECT day FROM days WHERE day IS NOT NULL)
