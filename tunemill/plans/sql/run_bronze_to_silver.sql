WITH
    landed AS MATERIALIZED (SELECT source_table FROM {{landed_records}}),
    users AS (SELECT * FROM main.users QUALIFY snapshot_date = max(snapshot_date) OVER ()),
    user_profiles AS (SELECT * FROM main.user_profiles QUALIFY snapshot_date = max(snapshot_date) OVER ()),
    raw (table_name) AS (
        SELECT source_table FROM landed
        UNION ALL SELECT source_table FROM {{raw_events}}
        UNION ALL SELECT 'users' FROM users
        UNION ALL SELECT 'user_profiles' FROM user_profiles
        UNION ALL SELECT 'songs' FROM songs
        UNION ALL SELECT 'artists' FROM artists
        UNION ALL SELECT 'albums' FROM albums
        UNION ALL SELECT 'genres' FROM genres
        UNION ALL SELECT 'ads' FROM ads
    ),
    counts AS (
        SELECT *, 'events' AS category FROM (
            {{cleaning_counts play_history}} UNION ALL {{cleaning_counts ad_impressions}}
            UNION ALL {{cleaning_counts likes}} UNION ALL {{cleaning_counts payments}}
            UNION ALL {{cleaning_counts follows}}
        )
        UNION ALL SELECT *, 'catalog' FROM (
            {{cleaning_counts users}} UNION ALL {{cleaning_counts user_profiles}}
            UNION ALL {{cleaning_counts songs}} UNION ALL {{cleaning_counts artists}}
            UNION ALL {{cleaning_counts albums}} UNION ALL {{cleaning_counts genres}}
            UNION ALL {{cleaning_counts ads}} UNION ALL {{cleaning_counts subscriptions}}
            UNION ALL {{cleaning_counts playlists}} UNION ALL {{cleaning_counts playlist_songs}}
            UNION ALL {{cleaning_counts song_genres}}
        )
    )
SELECT
    table_name, category, coalesce(raw_rows, 0) AS rows_in, rows_out,
    rows_in - accepted AS rows_error, accepted - rows_out AS rows_duplicate,
    CASE WHEN rows_in = 0 THEN 'skipped' ELSE 'success' END AS status
FROM counts
LEFT JOIN (SELECT table_name, count(*) AS raw_rows FROM raw GROUP BY ALL) USING (table_name)
