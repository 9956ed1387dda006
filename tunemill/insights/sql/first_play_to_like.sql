SELECT
    user_id, song_id, count(*) AS plays, min(played_at) AS first_played_at, liked_at,
    CASE WHEN liked_at IS NOT NULL THEN count(*) FILTER (played_at <= liked_at) END AS plays_before_like,
    (liked_at::DATE - min(played_at)::DATE)::INT AS days_to_like
FROM {{silver_play_history}}
LEFT JOIN {{silver_likes}} USING (user_id, song_id)
GROUP BY user_id, song_id, liked_at
