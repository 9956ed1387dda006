-- Each genre's figures per day or month.
SELECT *, plays / sum(plays) OVER (PARTITION BY period) AS play_share
FROM (
    SELECT
        date_trunc(':value', played_at)::DATE AS period, genre_id, count(*) AS plays,
        count(DISTINCT user_id) AS listeners, sum(duration_played)::BIGINT AS total_duration,
        avg(round(completion_rate * 10000)) / 10000 AS avg_completion_rate
    FROM {{silver_play_history}}
    WHERE genre_id IS NOT NULL
    GROUP BY ALL
)
