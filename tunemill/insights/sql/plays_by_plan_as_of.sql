SELECT
    date_trunc('month', played_at)::DATE AS month_start,
    coalesce(plan, 'unknown') AS plan, coalesce(country, 'unknown') AS country,
    count(*) AS plays, count(DISTINCT play.user_id) AS listeners,
    sum(duration_played)::BIGINT AS total_duration, count(*) FILTER (is_skipped) / count(*) AS skip_rate
FROM {{silver_play_history}} AS play
LEFT JOIN {{user_versions}} AS account ON account.user_id = play.user_id
    AND played_at::DATE BETWEEN effective_date AND coalesce(expiry_date, 'infinity')
GROUP BY ALL
