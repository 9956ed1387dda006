-- The like facts, without surrogate keys.
SELECT like_id, user_id, song_id, {{date_key liked_at}} AS date_key, liked_at
FROM {{silver_likes}}
WHERE user_id IN (SELECT user_id FROM {{user_versions}}) AND song_id IN (SELECT song_id FROM {{song_members}})
