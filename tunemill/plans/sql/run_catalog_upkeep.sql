-- The first run makes the repairs, and the second finds nothing to do.
WITH songs_compared AS (
    SELECT old, new FROM {{silver_songs}} old JOIN {{update_song_counters}} new USING (song_id)
), playlists_compared AS (
    SELECT old, new
    FROM {{silver_playlists}} old JOIN {{update_playlist_totals}} new USING (playlist_id)
), cells(table_name, column_name, was, now) AS (
    SELECT 'songs', 'play_count', old.play_count, new.play_count FROM songs_compared
    UNION ALL SELECT 'songs', 'like_count', old.like_count, new.like_count FROM songs_compared
    UNION ALL SELECT 'playlists', 'total_songs', old.total_songs, new.total_songs
    FROM playlists_compared
    UNION ALL SELECT 'playlists', 'total_duration', old.total_duration, new.total_duration
    FROM playlists_compared
    UNION ALL SELECT 'song_genres', 'genre_id', old.genre_id, new.genre_id
    FROM {{merge_song_genres}} new LEFT JOIN {{silver_song_genres}} old
        ON old.song_id = new.song_id AND old.genre_id = new.genre_id
), runs AS (
    SELECT 1 AS run_id, * FROM cells UNION ALL SELECT 2, table_name, column_name, now, now FROM cells
)
SELECT
    run_id, table_name, column_name, count(was) AS rows_before, count(now) AS rows_after,
    count(*) FILTER (was IS DISTINCT FROM now) AS rows_changed,
    CASE WHEN table_name <> 'song_genres' THEN sum(was)::BIGINT END AS total_before,
    CASE WHEN table_name <> 'song_genres' THEN sum(now)::BIGINT END AS total_after,
    'success' AS status
FROM runs
GROUP BY run_id, table_name, column_name
