SELECT
    date_trunc('month', played_at)::DATE AS month_start, artist_id, count(*) AS plays,
    count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs_played,
    sum(duration_played)::BIGINT AS total_duration
FROM {{silver_play_history}}
WHERE artist_id IS NOT NULL
GROUP BY ALL
