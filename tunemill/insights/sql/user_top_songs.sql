WITH history AS {{silver_play_history}}
SELECT user_id, place AS song_rank, song_id, plays FROM {{ranked_per_user song_id}} WHERE place <= 80
