WITH history AS {{silver_play_history}}
SELECT
    genre_id, list(song_id ORDER BY hot_rank) AS song_ids,
    count(*)::INT AS song_count, sum(song_plays)::BIGINT AS plays
FROM {{hot_songs}}
GROUP BY ALL
