SELECT
    id AS genre_id, {{title_case name}} AS name, {{trimmed description}} AS description,
    coalesce({{utc created_at}}, {{run_time}}) AS created_at
FROM genres
WHERE id > 0 AND {{trimmed name}} <> ''
