-- Columns of every landed table, with the narrowest type that holds all its batches.
WITH fields AS (
  SELECT source_name, table_name, batch_exec_date, unnest(fields) AS f FROM landed_fields
), kinds AS (
  SELECT source_name, table_name, lower(f.name) AS column_name, batch_exec_date, f.value AS value, f.type AS type,
         CASE WHEN f.type = 'int' THEN 10 WHEN f.type = 'bigint' THEN 19
              WHEN f.type LIKE 'decimal(%' THEN regexp_extract(f.type, '\((\d+),(\d+)\)', 1)::INT - regexp_extract(f.type, '\((\d+),(\d+)\)', 2)::INT END AS before,
         CASE WHEN f.type LIKE 'decimal(%' THEN regexp_extract(f.type, '\((\d+),(\d+)\)', 2)::INT ELSE 0 END AS after,
         CASE WHEN f.type LIKE 'decimal(%' THEN 'decimal' ELSE coalesce(f.type, 'none') END AS kind
  FROM fields WHERE f.name IS NOT NULL
), columns AS (
  SELECT source_name, table_name, column_name, min(batch_exec_date) AS first_batch, count(value) AS value_count,
         list_sort(list(DISTINCT kind)) AS kinds, max(before) AS before, max(after) AS after
  FROM kinds GROUP BY ALL
)
SELECT source_name, table_name, column_name,
       CASE WHEN kinds IN (['decimal'], ['decimal', 'int'], ['bigint', 'decimal'], ['bigint', 'decimal', 'int'])
              THEN CASE WHEN before + after <= 38 THEN 'decimal(' || (before + after) || ',' || after || ')' END
            WHEN len(kinds) = 1 AND kinds[1] IN ('int', 'bigint', 'double', 'date', 'timestamp', 'boolean', 'string') THEN kinds[1]
            WHEN kinds = ['bigint', 'int'] THEN 'bigint' WHEN kinds = ['double', 'int'] THEN 'double'
            WHEN kinds = ['date', 'timestamp'] THEN 'timestamp' END AS target_type,
       first_batch, value_count
FROM columns
