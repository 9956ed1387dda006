SELECT * FROM (
    SELECT * FROM {{accepted_follows}}
    QUALIFY row_number() OVER (PARTITION BY follow_id ORDER BY user_id, artist_id, followed_at) = 1
)
QUALIFY row_number() OVER (PARTITION BY user_id, artist_id ORDER BY followed_at, follow_id) = 1
