WITH user_days AS (SELECT DISTINCT user_id, played_at::DATE AS active_on FROM {{silver_play_history}})
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (active_on = activity_date) AS dau,
    count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS wau,
    count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT active_on AS activity_date FROM user_days)
JOIN user_days ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
