SELECT * EXCLUDE (artist_id, genre_id, duration) FROM {{checked_plays}} WHERE reject_reason IS NOT NULL
