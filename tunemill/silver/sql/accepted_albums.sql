SELECT
    album_id, {{trimmed title}} AS title, artist_id, {{trimmed cover_url}} AS cover_url, release_date,
    coalesce(total_tracks, 0)::BIGINT AS total_tracks, {{trimmed description}} AS description,
    coalesce(is_active, true) AS is_active,
    {{utc created_at}} AS created_at, {{utc updated_at}} AS updated_at
FROM albums
WHERE album_id > 0 AND artist_id > 0 AND {{trimmed title}} <> ''
