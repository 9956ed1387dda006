-- How often one song came right after another in a session.
SELECT origin, song_id AS target, count(*) AS weight
FROM (
    SELECT song_id, lag(song_id) OVER (PARTITION BY session_id ORDER BY played_at, song_id) AS origin
    FROM {{silver_play_history}}
)
WHERE origin <> song_id
GROUP BY ALL
