WITH known_genres AS {{silver_genres}}
SELECT song_id, genre_id, name AS genre_name, bool_and(offered) AS inserted
FROM (
    SELECT song_id, genre_id, false AS offered FROM {{silver_song_genres}}
    UNION ALL SELECT song_id, genre_id, true FROM {{silver_songs}} SEMI JOIN known_genres USING (genre_id)
)
LEFT JOIN known_genres USING (genre_id)
GROUP BY ALL
