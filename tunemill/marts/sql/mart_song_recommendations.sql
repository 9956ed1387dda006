WITH history AS {{silver_play_history}}, unheard AS (
    SELECT user_id, song_id, genre_id, song_plays, hot_rank, coalesce(place <= 3, false) AS is_favourite
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM history), {{hot_songs}})
    LEFT JOIN {{ranked_per_user genre_id}} USING (user_id, genre_id)
    ANTI JOIN history USING (user_id, song_id)
), candidates AS (
    SELECT * FROM unheard QUALIFY is_favourite = max(is_favourite) OVER (PARTITION BY user_id)
)
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY hot_rank)::INT AS rec_rank,
    song_id, genre_id, song_plays, CASE WHEN is_favourite THEN 'genre' ELSE 'global' END AS basis
FROM candidates
QUALIFY rec_rank <= 10
