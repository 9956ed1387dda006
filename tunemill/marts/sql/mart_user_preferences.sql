WITH history AS {{silver_play_history}}
SELECT user_id, genre_id AS top_genre_id, artist_id AS top_artist_id, hour_of_day AS top_hour, source AS top_source
FROM {{ranked_per_user hour_of_day}}
LEFT JOIN {{ranked_per_user genre_id}} USING (user_id, place)
LEFT JOIN {{ranked_per_user artist_id}} USING (user_id, place)
LEFT JOIN {{ranked_per_user source}} USING (user_id, place)
WHERE place = 1
