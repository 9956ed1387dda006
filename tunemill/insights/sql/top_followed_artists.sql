SELECT
    row_number() OVER (ORDER BY count(user_id) DESC, artist_id)::INT AS artist_rank,
    artist_id, name, count(user_id) AS followers
FROM {{silver_artists}}
LEFT JOIN {{silver_follows}} USING (artist_id)
GROUP BY artist_id, name
QUALIFY artist_rank <= 30
