SELECT
    *,
    avg(dau) OVER (ORDER BY activity_date ROWS 6 PRECEDING) AS dau_avg_7,
    dau - lag(dau) OVER (ORDER BY activity_date) AS dau_change
FROM (
    SELECT played_at::DATE AS activity_date, count(DISTINCT user_id) AS dau
    FROM {{silver_play_history}}
    GROUP BY ALL
)
