SELECT
    song_id, {{trimmed title}} AS title, artist_id, album_id, genre_id, duration::BIGINT AS duration,
    {{trimmed file_url}} AS file_url, {{trimmed cover_url}} AS cover_url, {{trimmed lyrics}} AS lyrics,
    coalesce(play_count, 0) AS play_count, coalesce(like_count, 0) AS like_count,
    {{title_case mood}} AS mood, coalesce(lower({{non_blank language}}), 'en') AS language,
    coalesce(is_active, true) AS is_active, release_date,
    {{utc created_at}} AS created_at, {{utc updated_at}} AS updated_at
FROM songs
WHERE song_id > 0 AND artist_id > 0 AND duration >= 0
    AND {{trimmed title}} <> '' AND {{trimmed file_url}} <> ''
