WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM users
)
SELECT month_start, plan, count(*) AS user_count
FROM months
JOIN {{user_versions}} ON last_day(month_start) BETWEEN effective_date AND coalesce(expiry_date, 'infinity')
GROUP BY ALL
