SELECT
    artist_id, {{trimmed name}} AS name, {{trimmed bio}} AS bio, {{trimmed image_url}} AS image_url,
    {{title_case country}} AS country, coalesce(is_active, true) AS is_active,
    {{utc created_at}} AS created_at, {{utc updated_at}} AS updated_at
FROM artists
WHERE artist_id > 0 AND {{trimmed name}} <> ''
