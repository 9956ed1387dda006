WITH runs (run_id, extract_from, extract_to) AS (
    VALUES (1, TIMESTAMP '1999-12-31 17:00:00', TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2025-07-01', {{run_time}})
), counts (run_id, source_table, category, row_count) AS (
    SELECT run_id, source_table, 'events', count(*) FILTER (event_time > extract_from AND event_time <= extract_to)
    FROM (SELECT *, unnest(['play_history', 'ad_impressions', 'likes', 'payments']) AS source_table FROM runs)
    LEFT JOIN {{raw_events}} USING (source_table)
    GROUP BY ALL
    UNION ALL SELECT run_id, 'songs', 'catalog', (SELECT count(*) FROM songs) FROM runs
    UNION ALL SELECT run_id, 'artists', 'catalog', (SELECT count(*) FROM artists) FROM runs
    UNION ALL SELECT run_id, 'albums', 'catalog', (SELECT count(*) FROM albums) FROM runs
    UNION ALL SELECT run_id, 'genres', 'catalog', (SELECT count(*) FROM genres) FROM runs
    UNION ALL SELECT run_id, 'ads', 'catalog', (SELECT count(*) FROM ads) FROM runs
    UNION ALL SELECT run_id, 'users', 'catalog', (
        SELECT count(*) FROM users
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM users WHERE snapshot_date <= extract_to)
    ) FROM runs
    UNION ALL SELECT run_id, 'user_profiles', 'catalog', (
        SELECT count(*) FROM user_profiles
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_profiles WHERE snapshot_date <= extract_to)
    ) FROM runs
)
SELECT run_id, source_table, category, extract_from, extract_to, row_count FROM counts JOIN runs USING (run_id)
