-- Every raw play with its song, and the reason if it is rejected.
SELECT
    play_history.* REPLACE ({{utc played_at}} AS played_at, {{utc arrived_at}} AS arrived_at),
    artist_id, genre_id, duration,
    CASE
        WHEN (user_id > 0 AND play_history.song_id > 0 AND played_at IS NOT NULL AND duration_played >= 0) IS NOT TRUE
            THEN 'invalid_fields'
        WHEN (duration > 0) IS NOT TRUE THEN 'song_lookup_failed'
    END AS reject_reason
FROM play_history
LEFT JOIN (
    SELECT * FROM songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC, duration, artist_id, genre_id) = 1
) AS song ON song.song_id = play_history.song_id
