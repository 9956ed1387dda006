SELECT day_of_week, hour_of_day, count(user_id) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT (range // 24)::INT AS day_of_week, (range % 24)::INT AS hour_of_day FROM range(168))
LEFT JOIN {{silver_play_history}} USING (day_of_week, hour_of_day)
GROUP BY ALL
