-- The plays that are long enough for the gold layer, with completion in whole basis points.
SELECT *, played_at::DATE AS process_date, round(completion_rate * 10000)::BIGINT AS completion_points
FROM {{silver_play_history}}
WHERE duration_played > 20
