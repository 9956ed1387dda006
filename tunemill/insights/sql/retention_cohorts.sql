WITH members AS (
    SELECT user_id, date_trunc('month', arg_min(registration_date, effective_date))::DATE AS cohort_month
    FROM {{user_versions}}
    GROUP BY user_id
)
SELECT
    cohort_month, date_diff('month', cohort_month, played_at::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
JOIN {{silver_play_history}} USING (user_id)
WHERE played_at >= cohort_month
GROUP BY 1, 2, 3
