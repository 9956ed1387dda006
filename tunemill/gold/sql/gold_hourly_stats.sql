SELECT
    process_date, hour_of_day, day_of_week,
    count(play_id) AS play_count, count(DISTINCT user_id) AS unique_listeners,
    {{half_even_mean completion_points}} / 10000 AS avg_completion_rate
FROM {{listens}}
GROUP BY ALL
