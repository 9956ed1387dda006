SELECT
    * EXCLUDE (place),
    CASE WHEN place <= 10 THEN 'A' WHEN place <= 30 THEN 'B' WHEN place <= 60 THEN 'C' ELSE 'D' END AS tier
FROM (
    SELECT
        artist_id, name, count(DISTINCT user_id) AS followers, count(DISTINCT album_id) AS albums,
        row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, artist_id) AS place
    FROM {{silver_artists}}
    LEFT JOIN {{silver_follows}} USING (artist_id)
    LEFT JOIN {{silver_albums}} USING (artist_id)
    GROUP BY artist_id, name
)
