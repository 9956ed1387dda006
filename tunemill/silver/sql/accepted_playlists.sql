SELECT
    {{json_integer playlist_id}} AS playlist_id, {{json_integer user_id}} AS user_id,
    {{trimmed raw_name}} AS name,
    {{trimmed raw_description}} AS description,
    {{trimmed raw_cover_url}} AS cover_url,
    coalesce((record -> 'is_public')::VARCHAR = 'true', false) AS is_public,
    coalesce({{json_integer total_songs}}, 0) AS total_songs,
    coalesce({{json_integer total_duration}}, 0) AS total_duration,
    {{json_time created_at}} AS created_at, {{json_time updated_at}} AS updated_at
FROM (
    SELECT *, {{json_text name}} AS raw_name, {{json_text description}} AS raw_description,
        {{json_text cover_url}} AS raw_cover_url
    FROM {{landed_records}}
)
WHERE source_table = 'playlists' AND playlist_id > 0 AND user_id > 0 AND name <> ''
