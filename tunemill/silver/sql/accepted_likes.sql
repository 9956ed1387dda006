SELECT like_id, user_id, song_id, {{utc liked_at}} AS liked_at
FROM likes
WHERE like_id > 0 AND user_id > 0 AND song_id > 0 AND liked_at IS NOT NULL
