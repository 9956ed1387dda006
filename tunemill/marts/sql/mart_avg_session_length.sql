WITH gaps AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) + INTERVAL 30 MINUTE AS after_gap
    FROM {{silver_play_history}}
), sessions AS (
    SELECT min(played_at) AS started, max(played_at + to_seconds(duration_played)) AS ended, count(*) AS plays
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no FROM gaps)
    GROUP BY user_id, session_no
)
SELECT
    started::DATE AS session_date, count(*) AS sessions,
    avg((epoch_us(ended) - epoch_us(started))::DOUBLE) / 60000000 AS avg_minutes,
    avg(plays::DOUBLE) AS avg_plays
FROM sessions
GROUP BY ALL
