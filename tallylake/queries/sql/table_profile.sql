WITH sizes AS (SELECT table_name, total AS row_count FROM "@duplicate_keys")
SELECT table_name, column_name, ordinal_position::INT AS column_position,
       replace(lower(data_type), 'varchar', 'string') AS data_type, row_count,
       (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM information_schema.columns JOIN sizes USING (table_name)
