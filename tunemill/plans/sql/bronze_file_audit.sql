WITH sidecars AS (
    SELECT file_path AS sidecar_path, CASE WHEN json_valid(content) THEN content::JSON END AS record
    FROM bronze_files
    WHERE ends_with(file_path, '_metadata.json')
)
SELECT
    file_path, source_table, extracted_at, form,
    len(records) AS record_count,
    {{json_integer row_count}} AS declared_count,
    record_count = declared_count AS counts_match,
    is_latest
FROM {{landed_files}}
LEFT JOIN sidecars ON sidecar_path = regexp_replace(file_path, '\.json$', '_metadata.json')
