SELECT
    user_id, count(*) AS plays, sum(duration_played)::BIGINT AS total_duration,
    count(DISTINCT song_id) AS unique_songs, count(DISTINCT artist_id) AS unique_artists,
    count(DISTINCT played_at::DATE) AS active_days,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM {{silver_play_history}}
GROUP BY ALL
