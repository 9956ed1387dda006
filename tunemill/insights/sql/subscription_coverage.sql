WITH spans AS (
    SELECT subscription_id, user_id, start_date, coalesce(end_date, 'infinity') AS ends
    FROM {{silver_subscriptions}}
    WHERE status <> 'cancelled' AND ends > start_date
), marked AS (
    SELECT *, start_date > max(ends) OVER (
        PARTITION BY user_id ORDER BY start_date, subscription_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_lapse
    FROM spans
)
SELECT
    user_id, period_no::INT AS period_no, min(start_date) AS period_start,
    nullif(max(ends), 'infinity') AS period_end, count(*) AS subscription_count
FROM (SELECT *, 1 + count(*) FILTER (after_lapse) OVER (PARTITION BY user_id ORDER BY start_date) AS period_no FROM marked)
GROUP BY ALL
