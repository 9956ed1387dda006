WITH history AS {{silver_play_history}}
SELECT user_id, place AS artist_rank, artist_id, plays FROM {{ranked_per_user artist_id}} WHERE place <= 20
