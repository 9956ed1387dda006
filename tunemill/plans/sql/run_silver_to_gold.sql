WITH inputs AS (
    SELECT
        played_at::DATE AS process_date,
        unnest(['daily_play_stats', 'daily_user_stats', 'hourly_stats', 'daily_genre_stats']) AS table_name,
        duration_played > 20 AS counts
    FROM {{silver_play_history}}
    UNION ALL SELECT shown_at::DATE, 'daily_ad_stats', true FROM {{silver_ad_impressions}}
), outputs (process_date, table_name) AS (
    SELECT process_date, 'daily_play_stats' FROM {{gold_daily_play_stats}}
    UNION ALL SELECT process_date, 'daily_user_stats' FROM {{gold_daily_user_stats}}
    UNION ALL SELECT process_date, 'hourly_stats' FROM {{gold_hourly_stats}}
    UNION ALL SELECT process_date, 'daily_genre_stats' FROM {{gold_daily_genre_stats}}
    UNION ALL SELECT process_date, 'daily_ad_stats' FROM {{gold_daily_ad_stats}}
)
SELECT
    process_date, table_name, count(*) FILTER (counts) AS rows_in,
    count(*) FILTER (NOT counts) AS rows_too_short, coalesce(max(written), 0) AS rows_out,
    CASE WHEN rows_in = 0 THEN 'skipped' ELSE 'success' END AS status
FROM inputs
LEFT JOIN (SELECT *, count(*) AS written FROM outputs GROUP BY ALL) USING (process_date, table_name)
GROUP BY process_date, table_name
