WITH first_run AS (
    WITH play_history AS (
        SELECT * FROM main.play_history
        WHERE played_at > {{first_watermark}} AND played_at <= {{previous_run_time}}
    )
    SELECT *, 1 AS run_id FROM {{silver_play_history}}
), second_run AS (
    WITH play_history AS (
        SELECT * FROM main.play_history
        WHERE played_at > {{previous_run_time}} AND {{utc played_at}} <= {{run_time}}
    )
    SELECT *, 2 AS run_id FROM {{silver_play_history}}
)
SELECT
    run_id, played_at::DATE AS play_date, count(*) AS plays,
    count(DISTINCT user_id) AS listeners, sum(duration_played)::BIGINT AS total_duration
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run ANTI JOIN first_run USING (play_id))
GROUP BY ALL
