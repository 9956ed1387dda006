-- Each data file with its form and the list of its records.
WITH files AS (
    SELECT
        file_path, source_table, {{utc extracted_at}} AS extracted_at,
        CASE WHEN json_valid(content) THEN content::JSON END AS document,
        [line FOR line IN string_split(content, chr(10)) IF {{trimmed line}} <> ''] AS lines
    FROM bronze_files
    WHERE NOT ends_with(file_path, '_metadata.json')
), candidates AS (
    SELECT
        *,
        CASE json_type(document) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'lines' END AS tried,
        CASE tried
            WHEN 'array' THEN json_extract(document, '$[*]')
            WHEN 'object' THEN [document]
            ELSE [(CASE WHEN json_valid(line) THEN line ELSE '0' END)::JSON FOR line IN lines]
        END AS items,
        len(lines) > 0 AND len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) AS readable
    FROM files
)
SELECT
    file_path, source_table, extracted_at,
    CASE WHEN readable THEN tried ELSE 'unreadable' END AS form,
    CASE WHEN readable THEN items ELSE [] END AS records,
    extracted_at = max(extracted_at) OVER (PARTITION BY source_table) AS is_latest
FROM candidates
