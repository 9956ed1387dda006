SELECT
    process_date, genre_id,
    count(play_id) AS play_count, count(DISTINCT user_id) AS unique_listeners,
    sum(duration_played)::BIGINT AS total_duration,
    {{half_even_mean completion_points}} / 10000 AS avg_completion_rate
FROM {{listens}}
WHERE genre_id IS NOT NULL
GROUP BY ALL
