SELECT
    process_date, user_id, sum(duration_played)::BIGINT AS total_duration_played,
    count(play_id) AS total_songs, count(DISTINCT song_id) AS unique_songs,
    {{half_even_mean completion_points}} / 10000 AS avg_completion_rate,
    count(*) FILTER (is_completed) AS completed_count, count(*) FILTER (is_skipped) AS skip_count
FROM {{listens}}
GROUP BY ALL
