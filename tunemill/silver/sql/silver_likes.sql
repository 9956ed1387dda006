SELECT * FROM (
    SELECT * FROM {{accepted_likes}}
    QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY user_id, song_id, liked_at) = 1
)
QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY liked_at, like_id) = 1
