-- (source, table) pairs held by more than one config row, with ids ascending.
SELECT source_name, table_name, count(*) AS entries, list_sort(list(id)) AS ids
FROM control_config GROUP BY source_name, table_name HAVING count(*) > 1
