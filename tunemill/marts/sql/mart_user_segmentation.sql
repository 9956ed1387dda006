WITH listeners AS (
    SELECT
        user_id, count(*) AS plays, max(played_at)::DATE AS last_play_date,
        (max(max(played_at)::DATE) OVER () - max(played_at)::DATE)::INT AS recency_days
    FROM {{silver_play_history}}
    GROUP BY user_id
)
SELECT
    *,
    CASE
        WHEN recency_days >= 30 THEN 'churned'
        WHEN recency_days >= 15 THEN 'at_risk'
        WHEN recency_days >= 5 THEN 'occasional'
        WHEN 6 * (rank() OVER (active ORDER BY plays DESC) - 1) < count(*) OVER active THEN 'heavy'
        WHEN 2 * (rank() OVER (active ORDER BY plays DESC) - 1) < count(*) OVER active THEN 'regular'
        ELSE 'casual'
    END AS segment
FROM listeners
WINDOW active AS (PARTITION BY recency_days < 5)
