SELECT
    genre_id, count(*) AS plays, avg(round(completion_rate * 10000)) / 10000 AS avg_completion_rate,
    100 * count(*) FILTER (is_completed) / count(*) AS completed_pct,
    100 * count(*) FILTER (is_skipped) / count(*) AS skipped_pct
FROM {{silver_play_history}}
WHERE genre_id IS NOT NULL
GROUP BY ALL
