WITH early AS (
    WITH play_history AS (SELECT * FROM main.play_history WHERE arrived_at < TIMESTAMPTZ '2025-12-01 00:00:00+00')
    SELECT * FROM {{gold_daily_genre_stats}}
)
SELECT
    process_date, genre_id,
    coalesce(early.play_count, 0) AS plays_before,
    coalesce(early.unique_listeners, 0) AS listeners_before,
    coalesce(early.total_duration, 0) AS duration_before,
    coalesce(whole.play_count, 0) AS plays_after,
    coalesce(whole.unique_listeners, 0) AS listeners_after,
    coalesce(whole.total_duration, 0) AS duration_after
FROM early
FULL JOIN {{gold_daily_genre_stats}} AS whole USING (process_date, genre_id)
