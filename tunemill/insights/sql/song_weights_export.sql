SELECT
    song_id,
    CASE WHEN place <= 50 THEN 100 WHEN place <= 200 THEN 30 WHEN place <= 500 THEN 8
        WHEN place <= 800 THEN 2 ELSE 0.5 END::DOUBLE
    * CASE WHEN year(release_date) >= 2025 THEN 1.2 ELSE 1 END::DOUBLE AS hot_weight
FROM (
    SELECT song_id, release_date, row_number() OVER (ORDER BY count(user_id) DESC, song_id) AS place
    FROM {{silver_songs}}
    LEFT JOIN {{silver_play_history}} USING (song_id)
    GROUP BY song_id, release_date
)
