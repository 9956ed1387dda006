-- A result's name and number of rows.
SELECT ':value' AS table_name, count(*) AS row_count FROM {{:value}}
