-- The records that count: all follows, and the latest snapshot of the other tables.
SELECT source_table, file_path, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM {{landed_files}}
WHERE is_latest OR source_table = 'follows'
