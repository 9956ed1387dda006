SELECT DISTINCT * FROM {{accepted_song_genres}}
