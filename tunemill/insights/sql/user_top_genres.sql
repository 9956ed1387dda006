WITH history AS {{silver_play_history}}
SELECT user_id, place AS genre_rank, genre_id, plays FROM {{ranked_per_user genre_id}} WHERE place <= 3
