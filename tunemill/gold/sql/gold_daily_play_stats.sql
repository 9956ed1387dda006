SELECT
    process_date, song_id, artist_id, genre_id,
    count(play_id) AS play_count, count(DISTINCT user_id) AS unique_listeners,
    sum(duration_played)::BIGINT AS total_duration,
    {{half_even_mean completion_points}} / 10000 AS avg_completion_rate,
    count(*) FILTER (is_skipped) AS skip_count, count(*) FILTER (is_completed) AS completed_count
FROM {{listens}}
WHERE artist_id IS NOT NULL AND genre_id IS NOT NULL
GROUP BY ALL
