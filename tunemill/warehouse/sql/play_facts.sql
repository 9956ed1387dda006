-- The play facts, without surrogate keys.
SELECT
    play_id, user_id, song_id, artist_id,
    CASE WHEN genre_id IN (SELECT genre_id FROM {{genre_members}}) THEN genre_id END AS genre_id,
    {{date_key played_at}} AS date_key, hour_of_day, day_of_week, duration_played,
    duration AS song_duration, completion_rate, is_completed, is_skipped, source, played_at
FROM {{silver_play_history}}
WHERE user_id IN (SELECT user_id FROM {{user_versions}})
    AND song_id IN (SELECT song_id FROM {{song_members}})
    AND artist_id IN (SELECT artist_id FROM {{artist_members}})
