SELECT
    name AS genre_name, song_id, release_date,
    row_number() OVER (PARTITION BY name ORDER BY release_date DESC, song_id) AS place
FROM {{silver_songs}}
JOIN {{silver_genres}} USING (genre_id)
