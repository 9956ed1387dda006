SELECT
    song_id, coalesce(plays, play_count) AS play_count, coalesce(liked, like_count) AS like_count,
    (plays <> play_count OR liked <> like_count) IS TRUE AS changed
FROM {{silver_songs}}
LEFT JOIN (SELECT song_id, count(*) AS plays FROM {{silver_play_history}} GROUP BY ALL) USING (song_id)
LEFT JOIN (SELECT song_id, count(*) AS liked FROM {{silver_likes}} GROUP BY ALL) USING (song_id)
