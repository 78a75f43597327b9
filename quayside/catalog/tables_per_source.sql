-- Config rows per exact source name.
SELECT source_name, count(*) AS table_count FROM control_config GROUP BY source_name
